"""SentencePiece BPE encoding by backtracking over longest matches, and decoding.

Merging pairs one by one is not needed to know the result.  A sequence of
pieces is what merging gives exactly when every two neighbours, merged anew
from their characters, come out as those two pieces.  So the encoder walks a
word from the left, takes the longest piece that an Aho-Corasick automaton
finds there and that fits the piece before it, and steps back when nothing
fits.  A bitfield marks positions that cannot be completed, which keeps the
walk linear.

Words are encoded one at a time, as no piece spans the end of a word, and
common words are remembered.  Repeated spaces are the one place where pieces
share a rank, so that fitting neighbours don't decide; they are merged.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Sequence
from itertools import chain

import ahocorasick
from pyspark.sql import DataFrame

from centroidal.llm.frames import add_text_results
from centroidal.llm.vocabulary import SPACE, Vocabulary, default_model, load

#: Words, and pairs of pieces, that a task remembers.
REMEMBERED = 500_000
#: Up to this many characters, looking through all neighbours beats a heap.
SHORT = 40
UNKNOWN = float("-inf")

_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceEncoder:
    """Encodes texts exactly as the model's own library does."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        for piece in vocabulary.ids:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        self.known = {piece for piece in vocabulary.ids if len(piece) == 1}
        #: for each piece, the longest other piece that it begins with
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in vocabulary.ids), "") for p in vocabulary.ids}
        self.fitting: dict[tuple[str, str], bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}

    def merge(self, text: str) -> list[str]:
        """Merge neighbours, best rank first and then leftmost, until no piece can be formed."""
        scores, parts = self.vocabulary.scores, list(text)
        if len(parts) <= SHORT:
            ranks = [scores.get(a + b, UNKNOWN) for a, b in zip(parts, parts[1:], strict=False)]
            while ranks and (best := max(ranks)) != UNKNOWN:
                i = ranks.index(best)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                del ranks[i]
                if i:
                    ranks[i - 1] = scores.get(parts[i - 1] + parts[i], UNKNOWN)
                if i < len(ranks):
                    ranks[i] = scores.get(parts[i] + parts[i + 1], UNKNOWN)
            return parts
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = []

        def offer(left: int) -> None:
            right = after[left]
            if right < len(parts) and (score := scores.get(parts[left] + parts[right])) is not None:
                heapq.heappush(heap, (-score, left, right, parts[left] + parts[right]))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, left, right, piece = heapq.heappop(heap)
            if after[left] != right or not parts[left] or parts[left] + parts[right] != piece:
                continue
            parts[left], parts[right], after[left] = piece, "", after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(left)
            if before[left] >= 0:
                offer(before[left])
        return [p for p in parts if p]

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the characters of two neighbouring pieces gives these pieces again."""
        known = self.fitting.get((left, right))
        if known is None:
            if len(self.fitting) >= REMEMBERED:
                self.fitting.clear()
            known = self.merge(left + right) == ([left, right] if left else [right])
            self.fitting[left, right] = known
        return known

    def split(self, word: str) -> list[str]:
        """The pieces of a word whose characters are all known."""
        longest = {end - before: piece for end, (before, piece) in self.automaton.iter(word)}  # a later end wins
        fitting, shorter = self.fitting, self.shorter
        failed, taken, at, left, piece = 0, [], 0, "", longest[0]
        while True:
            end = at + len(piece)
            fits = False if failed >> end & 1 else fitting.get((left, piece))
            if fits or fits is None and self.fits(left, piece):
                taken.append(piece)
                if end == len(word):
                    return taken
                at, left, piece = end, piece, longest[end]
                continue
            piece = shorter[piece]
            while not piece:  # nothing fits here: step back to a shorter piece before
                failed |= 1 << at
                if not taken:
                    return self.merge(word)
                last = taken.pop()
                at, left, piece = at - len(last), taken[-1] if taken else "", shorter[last]

    def encode_word(self, word: str) -> tuple[int, ...]:
        ids, out = self.vocabulary.ids, []
        if word.startswith(SPACE * 2):
            pieces = self.merge(word)
        elif self.known.issuperset(word):
            pieces = self.split(word)
        else:  # a character without a piece stands alone
            known = re.split("([" + re.escape("".join({c for c in word if c not in ids})) + "])", word)
            pieces = [p for part in known if part for p in (self.split(part) if part[0] in ids else [part])]
        for piece in pieces:
            if (i := ids.get(piece)) is None:
                out += [self.vocabulary.byte_ids[b] for b in piece.encode()]
            else:
                out.append(i)
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without begin or end marks."""
        if not text:
            return []
        words, found = self.words, []
        for word in _WORD.findall(SPACE + text.replace(" ", SPACE)):
            ids = words.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(words) >= REMEMBERED:
                    words.clear()
                if len(word) <= 64:
                    words[word] = ids
            found.append(ids)
        return list(chain.from_iterable(found))


def encode_texts(docs: DataFrame, model: str | None = None, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``ids`` (array of int), the pieces of the whole text, and ``decoded``, the text they stand for.

    Null and empty texts get no ids.  ``model`` must be readable on every
    executor and defaults to the one in ``TOKENIZER_DIR``.  Columns of those
    names are replaced; all others stay.
    """
    path = model or default_model()

    def make():
        encoder = PieceEncoder(load(path))

        def compute(texts: Sequence[str]) -> list:
            ids = [encoder.encode(t) for t in texts]
            return [ids, [encoder.vocabulary.processor.decode(i) for i in ids]]

        return compute

    return add_text_results(docs, "ids array<int>, decoded string", make, text, keep)
