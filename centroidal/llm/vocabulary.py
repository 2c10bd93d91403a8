"""Pieces of a SentencePiece BPE model, as the encoders here need them."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import sentencepiece

SPACE = "▁"
MODEL_NAME = "piece_bpe_32k.model"


def default_model() -> str:
    """The model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and merge ranks (higher merges first)."""

    processor: sentencepiece.SentencePieceProcessor
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]

    @property
    def size(self) -> int:
        return self.processor.get_piece_size()


@lru_cache(maxsize=2)
def load(path: str) -> Vocabulary:
    """Read a model once per process and check what the callers rely on.

    The text must reach the merges unchanged but for spaces, and the space
    mark may only lead a piece: then no piece spans the end of a word.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    count = processor.get_piece_size()
    plain = [i for i in range(count) if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))]
    ids = {processor.id_to_piece(i): i for i in plain}
    scores = {piece: processor.get_score(i) for piece, i in ids.items()}
    byte_ids = tuple(processor.piece_to_id(f"<0x{b:02X}>") for b in range(256))
    probe = "  ﬁ Å　x\t\n "
    if processor.decode(processor.encode(probe)) != probe or not all(map(processor.is_byte, byte_ids)):
        raise ValueError("the model must keep texts as they are and fall back to bytes")
    if any(SPACE in piece.lstrip(SPACE) for piece in ids) or any(c not in ids for piece in ids for c in piece):
        raise ValueError("pieces must not span words and must be made of known characters")
    return Vocabulary(processor, ids, scores, byte_ids)
