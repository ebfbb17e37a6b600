"""Url rules and the vector graph against plain versions; the pipeline from end to end."""

import math
import random

import numpy as np
import pytest

from loanbook.llm import components, jaccard_groups, url_rules, vector_graph
from tests.conftest import data_dir


def test_longest_url_rule_decides(spark):
    rules = [*url_rules.PAGE_RULES, ("org/a", "block"), ("org/ab/c", "allow"), ("org/a", "allow")]
    r = random.Random(2)
    hosts = ["com", "a.com", "example.com", "www.example.com", "x.www.example.com", "net", "b.net", "org", "c.org", "xcom"]
    urls = [f"http://{r.choice(hosts)}{r.choice(['', '/', '/en', '/en/', '/en/1', '/es/x', '/fr/', '/a', '/abc', '/ab/cd'])}"
            f"{r.choice(['', '?q=/en/', '#/en/'])}" for _ in range(300)]
    urls += [None, "", "no url", "HTTP://Example.COM/en/?a://b", "x://y\nz.com/en/"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in url_rules.judge_urls(rows, rules).collect():
        found, url = row["url_verdict"], row["url"] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fitting = [(h.count("."), len(p), rule, verdict) for rule, verdict in rules
                   for h, p in [(rule.split("/", 1)[0], "/" + rule.split("/", 1)[1])]
                   if ("." + host).endswith("." + h) and path.startswith(p)]
        best = max(fitting, key=lambda f: (*f[:2], f[3] == "block"), default=(0, 0, None, "allow"))
        assert (found["host"], found["path"], found["rule"], found["verdict"]) == (host, path, best[2], best[3]), url


def test_similar_vectors_equal_all_pairs(spark):
    """Made-up vectors: a large tight family, copies, and rows that can link with nothing."""
    r = np.random.default_rng(4)
    family = r.normal(size=16) + 0.12 * r.normal(size=(300, 16))
    rows = [*family, *r.normal(size=(300, 16)), *[family[0]] * 40]
    table = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(rows)]
    table += [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [math.nan] * 16), (1004, [None] * 16), (1005, [1.0] * 3)]
    found = {x["vec_id"]: x for x in vector_graph.similar_vectors(
        spark.createDataFrame(table, "vec_id long, embedding array<float>")).collect()}
    units = vector_graph.unit(np.array([v for _, v in table[:640]]))
    near = units @ units.T >= 0.95
    assert len(found) == len(table)
    links = sum(found[i]["n_links"] for i in range(640))
    assert 0.97 * (near.sum() - 640) <= links <= near.sum() - 640
    assert all(found[i]["component_id"] == i and found[i]["kept"] and not found[i]["n_links"] for i in range(1000, 1006))
    assert found[600]["component_id"] == found[0]["component_id"]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199), (199, 200)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 160)}, 199: 199, 200: 199}


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline
    packed = corpus_pipeline.run(spark, data_dir("sf0.01"))
    left = {r[0] for r in packed.select("doc_id").distinct().collect()}
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet").toPandas()
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    alike = {r["doc_id"]: r["component_id"] for r in jaccard_groups.similar_documents(docs).collect()}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    single = [i for i in labels.doc_id[labels.quality == 1]
              if len((texts[i] or "").split()) >= 60 and list(alike.values()).count(alike[i]) == 1]
    assert sum(i in left for i in single) >= 0.97 * len(single)
    assert not left & set(labels.doc_id[labels.quality == 0])


def _hot_vectors(spark):
    """Made-up vectors, half of them around one centre: some tight families there, and many loose ones."""
    r = np.random.default_rng(8)
    centre = r.normal(size=24)
    families = [centre + 0.5 * r.normal(size=24) for _ in range(12)]
    rows = [f + 0.1 * r.normal(size=24) for f in families for _ in range(50)] + list(r.normal(size=(600, 24)))
    units = vector_graph.unit(np.array(rows))
    return units, spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(units)], "vec_id long, embedding array<double>")


def test_hot_centre_is_dealt_out_on_both_sides(spark):
    units, table = _hot_vectors(spark)
    settings = vector_graph.GraphSettings(shard_size=100, part_size=80, block_size=60)
    leaders = table.selectExpr("vec_id leader", "1L copies", "embedding")
    placed = vector_graph._shards(leaders, {24: units[:1]}, settings.margin)
    dealt = vector_graph._deal(placed, settings)
    groups = vector_graph._lookup_groups(dealt, leaders.selectExpr("leader", "array(leader) neighbours"))
    sizes = groups.groupBy("shard", "part", "block").agg({"is_query": "count"}).toPandas().iloc[:, -1]
    assert sizes.max() <= 1.5 * (settings.part_size + settings.block_size)
    assert dealt.where("own").count() == len(units)

    near = units @ units.T >= 0.95
    found = vector_graph.similar_vectors(table, settings).toPandas()
    assert 0.95 * (near.sum() - len(units)) <= found.n_links.sum() <= near.sum() - len(units)


def test_low_recall_widens_the_search_then_fails(spark, monkeypatch):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.01])], "vec_id long, embedding array<double>")
    tried, recalls = [], [0.5, 0.95, 0.1, 0.2, 0.3]

    def audit(leaders, classes, settings):
        tried.append(settings.beam)
        return recalls.pop(0)

    monkeypatch.setattr(vector_graph, "audit_recall", audit)
    assert {r["audited_recall"] for r in vector_graph.similar_vectors(table).collect()} == {0.95}
    with pytest.raises(RuntimeError):
        vector_graph.similar_vectors(table)
    assert tried == [16, 32, 16, 32, 64]


def test_no_vectors_give_no_rows(spark):
    assert vector_graph.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
