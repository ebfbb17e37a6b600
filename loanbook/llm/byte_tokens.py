"""Byte-level BPE token ids from a tokenizer's JSON file.

The encoder (a few megabytes, whatever the corpus) travels to the workers by
broadcast, so executors need no copy of the file and build it once, not per task. Encoding uses ``tiktoken``, which
gives the same ids as the file's own library several times faster. As there,
the string of an added token inside a text becomes that token's one id.
"""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer_path() -> str:
    """The English byte-level tokenizer in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def share_encoding(spark: SparkSession, path: str | None = None) -> Broadcast[tiktoken.Encoding]:
    """The encoder of a tokenizer file on the driver, for all workers."""
    with open(path or default_tokenizer_path(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(encoding_from_json(file.read()))


def _byte_symbols() -> dict[str, int]:
    """The characters that stand for bytes: printable ones for themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def encoding_from_json(tokenizer_json: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE whose ids rise in the order of its merges."""
    spec = json.loads(tokenizer_json)
    vocab = spec["model"]["vocab"]
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError("the tokenizer's ids do not follow the order of its merges")
    split = spec.get("pre_tokenizer") or {}
    if (spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
            or not split.get("use_regex", True)):
        raise ValueError("the tokenizer changes or splits texts in another way than plain byte-level BPE")
    added = spec.get("added_tokens", ())
    if any(token.get(rule) for token in added for rule in ("single_word", "lstrip", "rstrip")):
        raise ValueError("the tokenizer's added tokens depend on the text around them")
    special = {token["content"]: token["id"] for token in added}
    symbols = _byte_symbols()
    ranks = {bytes(symbols[c] for c in piece): i for piece, i in vocab.items() if piece not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def document_ids(encoding: tiktoken.Encoding, text: str | None, end_id: int = 0) -> np.ndarray:
    """The ids of a whole text and then ``end_id``; null is an empty text."""
    ids = encoding.encode(text or "", allowed_special="all")
    ids.append(end_id)
    return np.array(ids, "<u4")
