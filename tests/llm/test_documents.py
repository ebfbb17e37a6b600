"""Document operators against plain versions, on small invented texts and on the test tables."""

import json
import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanbook.llm import (byte_tokens, context_model, fit_packing, jaccard_groups, language_mix, line_rules,
                          piece_counts, piece_models, piece_transducer, slack_packing)
from loanbook.llm.shingles import shingle_sets
from loanbook.llm.slices import slices
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def invented_texts(n=60, seed=1):
    """Made-up prose with copies, near copies, odd characters, a token's name, an empty, a blank and a null text."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdeinorst", k=r.randint(1, 9))) for _ in range(300)]
    texts = [" ".join(r.choices(words, k=r.randint(1, 150))) + "." for _ in range(n)]
    for i in range(0, n, 5):
        changed = texts[i].split(" ")
        changed[r.randrange(len(changed))] = "Änderung"
        texts += [" ".join(changed), texts[i].upper(), texts[i]]
    return texts + ["", " \n ", None, "a", "你好 😀 ▁x\x0b\u2028y  z", "x" * 50_000, "word " * 9_000,
                    "one <|endoftext|> two  <|endoftext|><|endoftext|>\n"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "made up", 0) for i, t in enumerate(invented_texts())], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def words(text):
    return (text or "").encode().lower().split()


def expected_components(texts, width, percent):
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    component = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i in range(len(texts)):
            for j in range(i):
                both = len(sets[i] & sets[j])
                if both and 100 * both >= percent * len(sets[i] | sets[j]) and component[i] != component[j]:
                    component[i] = component[j] = min(component[i], component[j])
                    changed = True
    return {i: (len(sets[i]), component[i]) for i in range(len(texts))}


def test_shingles_take_little_memory_beside_the_texts():
    """Made-up texts of 4 MB in all; hashing them a megabyte at a time took ten times that megabyte and more."""
    texts = [" ".join(f"{i}x{j}" for j in range(150)) for i in range(4_000)]
    tracemalloc.start()
    try:
        assert sum(map(len, shingle_sets(texts, 5))) == 4_000 * 146
        assert tracemalloc.get_traced_memory()[1] < 10 << 20
    finally:
        tracemalloc.stop()


def test_slices_have_all_rows_in_order():
    batches = [list(range(5)), [], [5], list(range(6, 13))]
    parts = [part.column(0).to_pylist() for part in slices((pa.record_batch({"n": pa.array(b, pa.int64())}) for b in batches), 3)]
    assert parts == [[0, 1, 2], [3, 4], [5], [6, 7, 8], [9, 10, 11], [12]]
    series = [list(part) for part in slices((pd.Series(b, index=range(9, 9 + len(b)), dtype="int64") for b in batches), 3)]
    assert series == parts


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_documents_equal_all_pairs(docs, width, percent):
    found = jaccard_groups.similar_documents(docs, width, percent).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == expected_components(invented_texts(), width, percent)


def test_large_family_of_near_copies_spans_groups(spark):
    """Made-up family of 200 variants of one text: more than a group holds."""
    r, base = random.Random(3), [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(200):
        text = list(base)
        text[r.randrange(120)] = f"v{r.randrange(40)}"
        texts.append(" ".join(text))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = jaccard_groups.similar_documents(rows, 3, 90).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == expected_components(texts, 3, 90)


def test_texts_without_a_partner_are_not_joined(spark, monkeypatch):
    """Made-up texts, of which only each fiftieth has a near copy."""
    r, joined, packed_groups = random.Random(3), [], jaccard_groups._packed_groups
    monkeypatch.setattr(jaccard_groups, "_packed_groups",
                        lambda docs, *more: joined.append(docs.count()) or packed_groups(docs, *more))
    texts = [" ".join(str(r.randrange(10**6)) for _ in range(80)) for _ in range(500)]
    texts += [t + " end" for t in texts[::50]]
    found = jaccard_groups.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 90)
    assert sorted(r["doc_id"] for r in found.collect() if r["component_id"] != r["doc_id"]) == list(range(500, 510))
    assert 20 <= joined[0] < 30


@pytest.mark.parametrize("percent,pairs_a_group", [(80, 4), (90, 14)])
def test_families_are_joined_through_few_groups(spark, monkeypatch, percent, pairs_a_group):
    """Made-up families: variants of two texts that share a half, and a chain in which each text differs a little
    more from the first. At 90 percent many variants have few partners; all pairs would be 26 a group."""
    r, opened, links = random.Random(5), [], jaccard_groups._links
    monkeypatch.setattr(jaccard_groups, "GROUP_DOCS", 8)
    monkeypatch.setattr(jaccard_groups, "_links",
                        lambda groups, pairs, percent: opened.append(pairs.count()) or links(groups, pairs, percent))
    base = [f"w{i}" for i in range(120)]
    near = base[:60] + [f"n{i}" for i in range(60)]
    texts = []
    for first, count in ((base, 240), (near, 120)):
        for _ in range(count):
            text = list(first)
            for _ in range(r.randint(1, 3)):
                text[r.randrange(120)] = f"v{r.randrange(1000)}"
            texts.append(" ".join(text))
    texts += [" ".join([f"c{j}" for j in range(i)] + base[i:]) for i in range(60)]
    r.shuffle(texts)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = jaccard_groups.similar_documents(rows, 3, percent).collect()
    assert {row[0]: (row[1], row[2]) for row in found} == expected_components(texts, 3, percent)
    assert len(opened) == 2 and sum(opened) < pairs_a_group * len(texts) / 8, opened


@pytest.mark.parametrize("stored", [False, True])
def test_one_row_of_each_stays_whatever_the_ids(spark, scratch, stored):
    """Made-up rows: delivered twice, two texts under one id, null ids, and texts without a word."""
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(5, a), (5, a), (5, b), (3, a), (None, c), (None, c), (None, d), (7, d), (8, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    if stored:
        docs.repartition(3).write.parquet(f"{scratch}/stored documents")
        docs = spark.read.parquet(f"{scratch}/stored documents")
    kept = [tuple(r) for r in jaccard_groups.keep_one_of_each(docs, stored=stored).collect()]
    assert Counter(kept) == Counter([(3, a), (5, b), (None, c), (7, d), (8, None), (8, "")])


def test_line_rules_counts_and_verdicts():
    clean = "\n".join(" ".join(f"word{i}x{j}" for j in range(12)) + "." for i in range(6))
    kept = line_rules.judge_text(clean)
    assert kept[0] == clean and kept[1] == 72 and kept[7] is True
    menu = clean + "\n" + "\n".join("Home | About | Help | Log | Cart" * 8 for _ in range(3))
    verdict = dict(zip((p.split()[0] for p in line_rules.VERDICT_TYPE.split(", ")), line_rules.judge_text(menu)))
    assert verdict["navigation_lines"] == 3 and verdict["n_dup_lines"] == 2 and verdict["text"] == clean
    assert not line_rules.judge_text(None)[7] and line_rules.judge_text(None)[0] is None
    assert line_rules.repeated_window_words([b"a", b"b", b"c", b"d", b"a", b"b", b"c"]) == 6
    assert line_rules.repeated_window_words([b"a"] * 5) == 5


def test_a_phrase_condemns_only_lines_that_say_little_else():
    article = " ".join(f"word{i}" for i in range(80)) + ", and to read on, click here."
    judged = line_rules.judge_text(article)
    assert judged[0] == article and judged[7] and judged[11] == 0
    for line in ("Click here", "Sign up for our weekly letter", "© 2020 Made-up Inc. All rights reserved."):
        judged = line_rules.judge_text(article + "\n" + line)
        assert judged[0] == article and judged[7] and judged[11] == 1


def test_menus_and_teasers_fail_but_poems_and_lists_stay():
    """All made up: a menu with an entry a line, a page of teasers, a poem, and a short list within prose."""
    judged = lambda text: dict(zip((p.split()[0] for p in line_rules.VERDICT_TYPE.split(", ")), line_rules.judge_text(text)))
    menu = [f"Entry {i}" for i in range(72)]
    assert judged("\n\n".join(menu))["navigation_lines"] == 72 and not judged("\n".join(menu))["kept"]
    prose = [" ".join(f"word{i}x{j}" for j in range(20)) + "." for i in range(6)]
    mixed = judged("\n".join(prose[:3] + menu[:12] + prose[3:]))
    assert mixed["kept"] and mixed["text"] == "\n".join(prose)
    poem = "\n".join(f"line{i} of{i} some{i} made{i} up{i} poem{i}{',' * (i % 2)}" for i in range(24))
    listed = "\n".join([prose[0], "You need:", "salt", "two eggs", "flour", "a pan", *prose[1:]])
    for text in (poem, listed, "\n".join(prose) + "\nAnd then..."):
        assert judged(text)["kept"] and judged(text)["text"] == text
    teasers = judged("\n".join(line[:-1] + "..." for line in prose))
    assert teasers["punctuation_lines"] == 6 and not teasers["kept"]


def test_clean_documents_keeps_other_columns(spark):
    text = "\n".join(" ".join(f"w{i}x{j}" for j in range(12)) + "." for i in range(6))
    rows = spark.createDataFrame([(1, text + "\nclick here", 0, "clash"), (2, None, 0, "x")],
                                 "doc_id long, text string, n_chars long, _line_verdict string")
    assert line_rules.clean_documents(rows).collect() == [(1, text, len(text), "clash")]


def test_language_held_out_accuracy(spark):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", F.col("lang").alias("label"))
    found = language_mix.document_languages(spark, data_dir("sf0.01")).where("held_out").join(table, "doc_id")
    right = found.agg(F.avg((F.col("lang_pred") == F.col("label")).cast("int"))).first()[0]
    assert right >= 0.98


def test_language_mixture_and_odd_texts(empty):
    model = language_mix.train(empty)
    assert language_mix.mixture(model, "text") == ("und", 0.0, [], [])
    likelihood = np.full((2, 1 << language_mix.BUCKET_BITS), 1e-9)
    for i, text in enumerate(("the cat and the dog", "und der hund mit katze")):
        likelihood[i, language_mix.trigram_buckets(text)] = 0.05
    model = language_mix.LanguageModel(("de", "en")[::-1], likelihood)
    assert language_mix.mixture(model, "The CAT and the dog!")[0] == "en"
    mixed = language_mix.mixture(model, "the cat and the dog 12 und der hund mit katze")
    assert set(mixed[2]) == {"en", "de"} and math.isclose(sum(mixed[3]), 1, abs_tol=1e-6)
    for odd in (None, "", "12 ½ %%"):
        assert language_mix.mixture(model, odd)[:2] == ("und", 0.0)


def test_documents_stay_when_no_label_can_be_learnt_from(spark):
    ids = spark.range(100).select(F.col("id"), language_mix.held_out("id").alias("out")).collect()
    out, trained = (next(r["id"] for r in ids if r["out"] == side) for side in (True, False))
    rows = [(out, "the cat", "en"), (trained, "der Hund", None), (trained, "你好", None), (trained, "12 %", None),
            (trained, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [tuple(r) for r in language_mix.keep_known_languages(docs).collect()] == rows[:3]


def test_packed_pieces_cover_every_id_once(docs, empty):
    from tokenizers import Tokenizer
    from loanbook.llm.byte_tokens import default_tokenizer_path
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(invented_texts())}
    rows, held, places = slack_packing.pack_documents(docs).collect(), defaultdict(list), defaultdict(list)
    for r in rows:
        own = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert len(own) == r["length"] and zlib.crc32(np.array(own, "<u4")) == r["ids_crc32"]
        held[r["doc_id"]].append((r["start"], r["length"]))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans, total in [(sorted(held[i]), len(ids[i])) for i in ids] + [(sorted(p), None) for p in places.values()]:
        at = 0
        for start, length in spans:
            assert start == at
            at += length
        assert at == total if total else at <= 1024
    assert slack_packing.pack_documents(empty).collect() == []


def test_window_filling_is_closest_to_capacity():
    r = random.Random(5)
    for _ in range(200):
        counts = Counter(r.randint(1, 40) for _ in range(r.randint(1, 9)))
        filling = slack_packing.fill_window(counts, 50)
        items = list(counts.elements())
        items.remove(max(items))
        sums = {0}
        for n in items:
            sums |= {s + n for s in sums}
        assert sum(n * c for n, c in filling.items()) == max(s for s in sums if s <= 50 - max(counts)) + max(counts)
        assert all(c <= counts[n] for n, c in filling.items())


def test_id_matrix_round_trip(docs, empty):
    from loanbook.llm import byte_tokens
    encoding = byte_tokens.share_encoding(docs.sparkSession).value
    found = defaultdict(dict)
    for r in fit_packing.pack_sequences(docs, task_tokens=5_000).collect():
        ids, positions = (np.frombuffer(r[c], "<u2") for c in ("input_ids", "position_ids"))
        for doc_id, start, a, b in zip(r["doc_ids"], r["starts"], r["segment_ends"], r["segment_ends"][1:]):
            found[doc_id][start] = ids[a:b]
            assert positions[a:b].tolist() == list(range(b - a))
    for i, text in enumerate(invented_texts()):
        joined = np.concatenate([found[i][s] for s in sorted(found[i])])
        assert joined[-1] == 0 and encoding.decode(joined[:-1].tolist()) == (text or "")
    assert fit_packing.pack_sequences(empty).collect() == []


@pytest.mark.parametrize("setting", [{"normalizer": {"type": "NFC"}}, {"pre_tokenizer": {"type": "Whitespace"}},
                                     {"pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": True}}])
def test_tokenizers_that_prepare_texts_otherwise_are_refused(setting):
    spec = {"model": {"vocab": {"a": 0, "b": 1, "ab": 2}, "merges": ["a b"]},
            "normalizer": None, "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False}}
    with pytest.raises(ValueError, match="another way"):
        byte_tokens.encoding_from_json(json.dumps(spec | setting))


def test_pieces_equal_the_library(docs):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2
    path, model = piece_models.default_model_path(), piece_models.read_model()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [t for t in invented_texts() if len(t or "") < 2_000]
    transducer = piece_transducer.PieceTransducer(model, memory=50)
    assert [transducer.encode(t) for t in texts] == [library.encode(t or "") for t in texts]

    scores = {p: float(np.float32(s)) for p, s in piece_models.unigram_scores(model).items()}
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(open(path, "rb").read())
    proto.trainer_spec.model_type = 1
    for piece in proto.pieces:
        piece.score = scores.get(piece.piece, piece.score)
    unigram = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    counter = piece_counts.PieceCounter(scores, memory=50)
    assert [counter.count_text(t) for t in texts] == [len(unigram.encode(t or "")) for t in texts]
    rows = docs.select("text", piece_transducer.encoded_pieces(docs.sparkSession, "text").alias("e")).collect()
    assert all(r["e"]["decoded_equal"] or "▁" in r["text"] for r in rows)


def plain_context_log(contexts, text):
    total = 0.0
    for i in range(4, len(text)):
        excluded = set()
        for order in (4, 3, 2, 1, 0):
            followers = {k: n for k, n in contexts[text[i - order:i]].items() if k not in excluded}
            if not followers:
                continue
            weight = sum(followers.values()) + len(followers)
            if text[i] in followers:
                total += math.log10(followers[text[i]] / weight)
                break
            total += math.log10(len(followers) / weight)
            excluded |= set(followers)
        else:
            total -= math.log10(257 - len(excluded))
    return total


def test_context_scores_equal_a_plain_trie(docs, empty):
    texts = invented_texts()
    found = {r["doc_id"]: r for r in context_model.score_documents(docs, F.col("doc_id") % 3 != 0, least_blocks=4).collect()}
    tokens = [words(t) + [None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    total, contexts = sum(counts.values()), defaultdict(Counter)
    coded = [b"\xff" * 4 + (t or "").encode().lower() + b"\xfe" for t in texts]
    for i, text in enumerate(coded):
        for at in range(4, len(text) if i % 3 else 0):
            for order in (4, 3, 2, 1, 0):
                contexts[text[at - order:at]][text[at]] += 1
    for i, own in enumerate(tokens):
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert math.isclose(r["score"], plain_context_log(contexts, coded[i]), rel_tol=1e-5)
    assert context_model.score_documents(empty, F.lit(True)).collect() == []
