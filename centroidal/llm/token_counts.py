"""Exact token counts, with bounded work space for huge documents.

A long text is encoded in overlapping chunks.  Cutting a text anywhere spoils
the tokens around the cut, so two chunks are spliced where both agree on a
token boundary that no token could span: between two characters that no piece
of the vocabulary holds side by side.  The start of a word is such a place, and
text without spaces has others.  If an overlap holds none, it is widened until
one appears or the text ends.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from centroidal.llm.frames import add_text_results
from centroidal.llm.vocabulary import SPACE, Vocabulary, default_model, load

CHUNK_CHARS = 1 << 14
OVERLAP_CHARS = 256


class TokenCounter:
    """Counts the tokens of a text as encoding it whole would give them."""

    def __init__(self, vocabulary: Vocabulary, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.processor, self.chunk, self.overlap = vocabulary.processor, chunk, overlap
        self.chars = np.zeros(vocabulary.size, np.int64)
        for piece, i in vocabulary.ids.items():
            self.chars[i] = len(piece)
        for byte, i in enumerate(vocabulary.byte_ids):
            self.chars[i] = byte & 0xC0 != 0x80  # a character counts at its first byte
        self.joined = {piece[i : i + 2] for piece in vocabulary.ids for i in range(len(piece) - 1)}

    def starts(self, text: str, begin: int, end: int) -> np.ndarray:
        """Where each token of ``text[begin:end]`` starts in the text (the added space: one before)."""
        chars = self.chars[self.processor.encode(text[begin:end], num_threads=1)]
        return begin - 1 + np.cumsum(chars) - chars

    def count(self, text: str) -> int:
        if len(text) <= self.chunk:
            return len(self.processor.encode(text, num_threads=1))
        total, spliced, begin, end, overlap = 0, -1, 0, self.chunk, self.overlap
        starts = self.starts(text, begin, end)
        while end < len(text):
            following = max(begin + 1, end - overlap)
            after = self.starts(text, following, following + self.chunk + overlap)
            common = np.intersect1d(starts[starts > max(spliced, following)], after)
            stable = next((p for p in common[::-1].tolist() if text[p - 1 : p + 1].replace(" ", SPACE) not in self.joined), None)
            if stable is None:  # no common boundary: encode more of the text past the cut
                overlap *= 2
                end = min(len(text), end + overlap)
                starts = self.starts(text, begin, end)
                continue
            total += int(np.count_nonzero((starts >= spliced) & (starts < stable)))
            spliced, begin, starts = stable, following, after
            end, overlap = min(len(text), following + self.chunk + overlap), self.overlap
        return total + int(np.count_nonzero(starts >= spliced))


def count_tokens(docs: DataFrame, model: str | None = None, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text, without begin or end marks.

    Null and empty texts count zero.  ``model`` must be readable on every
    executor and defaults to the one in ``TOKENIZER_DIR``.  Columns of those
    names are replaced; all others stay.
    """
    path = model or default_model()

    def make():
        counter = TokenCounter(load(path))
        return lambda texts: [[len(t.encode()) for t in texts], [counter.count(t) for t in texts]]

    return add_text_results(docs, "n_bytes long, n_tokens long", make, text, keep)
