"""SentencePiece vocabularies: what a model file says, and how texts are split before encoding."""

from __future__ import annotations

import math
import os
import re
from dataclasses import dataclass

from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
NORMAL, UNKNOWN, BYTE = 1, 2, 6
BPE = 2

#: What lies between two places where no piece can reach across: spaces, then other characters.
_CHUNKS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass(frozen=True)
class PieceModel:
    """``pieces``: id and score of every normal piece; ``byte_ids``: the ids that stand for bytes."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    is_bpe: bool


def default_model_path() -> str:
    """The SentencePiece model in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_model(path: str | None = None) -> PieceModel:
    """A model with byte fallback that turns spaces into ``SPACE``, adds one in front and changes nothing else."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path or default_model_path(), "rb") as file:
        proto.ParseFromString(file.read())
    rules = proto.normalizer_spec
    pieces = {p.piece: (i, p.score) for i, p in enumerate(proto.pieces) if p.type == NORMAL}
    byte_ids = tuple(i for i, p in enumerate(proto.pieces) if p.type == BYTE)
    if (len(byte_ids) != 256 or rules.precompiled_charsmap or rules.remove_extra_whitespaces
            or not rules.add_dummy_prefix or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)):
        raise ValueError("only models with byte fallback, plain normalising and pieces within words are read")
    return PieceModel(pieces, byte_ids, proto.trainer_spec.model_type == BPE)


def unigram_scores(model: PieceModel) -> dict[str, float]:
    """Log-probabilities of the pieces: the model's own, or by Zipf's law where it only ranks them."""
    if not model.is_bpe:
        return {piece: score for piece, (_, score) in model.pieces.items()}
    ranked = sorted(model.pieces, key=lambda piece: (-model.pieces[piece][1], model.pieces[piece][0]))
    total = math.log(sum(1 / (rank + 3) for rank in range(len(ranked))))
    return {piece: -math.log(rank + 3) - total for rank, piece in enumerate(ranked)}


def chunks(text: str | None) -> list[str]:
    """The normalised text in parts that are encoded independently; none for null and empty."""
    return _CHUNKS.findall(SPACE + text.replace(" ", SPACE)) if text else []
