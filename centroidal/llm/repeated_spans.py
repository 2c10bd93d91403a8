"""Removal of byte passages that already occur in an earlier document.

Every byte covered by a 50-byte string that also starts in a document with a
smaller id is removed, so each repeated passage survives once.

The corpus order of all suffixes would answer that directly, but a suffix
array over every byte costs many times the corpus.  Only the order of equal
50-byte strings matters here, and text windows at places that a rolling hash
picks, as prefix-free parsing picks its own, give it from far less:

* A rolling hash picks *triggers* (a 20-byte string whose hash is the
  lowest of some 31 neighbours), so every 50-byte string holds a trigger and
  equal strings hold it at the same place.
* The text around a trigger is a *phrase*.  Equal phrases are the same
  dictionary entry and only the one in the smallest document is kept.
* Phrases of one trigger are sorted by what precedes the trigger and by what
  follows it.  Both sorts with their common-prefix lengths give every group of
  equal 50-byte strings.  No parse and no suffix array is built.
* A trigger inside a footer or a stock phrase may have a phrase in every
  document.  Beyond ``CROWDED`` phrases its 50-byte strings are spread by
  hashes of their own, and the smallest document of each is found in parts.

Documents are dealt into chunks.  A chunk settles its own repeated phrases
and sends each distinct phrase once, so a passage that sits in a third of all
documents costs one row per chunk.  50-byte strings count as equal after their
bytes were compared, when they lie at the same place of phrases with equal
64-bit fingerprints and triggers, or, around crowded triggers, when their own
64-bit fingerprints agree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A string of this many bytes counts as a repeated passage.
PASSAGE = 50
TRIGGER = 20
BEFORE = PASSAGE - TRIGGER  # bytes before a trigger that its phrase holds
#: Text bytes in a chunk of documents, and in the part of one that is hashed at once.
CHUNK_BYTES = 12 << 20
PART_BYTES = 1 << 18
#: Text bytes whose triggers meet in one bucket.
BUCKET_BYTES = 24 << 20
#: Phrases of one trigger that are compared in one place; their texts take some 12 MB.
CROWDED = 1 << 17

_EDGE = 2 * PASSAGE
_LAST = 2**63 - 1  # stands for a missing id: after all others
_ROOM = PART_BYTES + 2 * _EDGE + 1
_BASE = 0x9E3779B97F4A7C15
_CODES = np.cumprod(np.full(256, 0xD1342543DE82EF95, np.uint64)) ^ np.uint64(0x5851F42D4C957F2D)
_POWERS = np.cumprod(np.full(_ROOM, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(_ROOM, pow(_BASE, -1, 2**64), np.uint64))

#: What chunks ask about: triggers, whole phrases, texts around triggers, and single 50-byte strings.
TRIGGERS, PHRASES, TEXTS, STRINGS = range(4)
#: Answers for a trigger: one phrase only, some to compare in one place, or too many for that.
ALONE, SHARED, SPREAD = range(3)

#: A text has up to this many times more strings than phrases, so they get more buckets.
_STRING_BUCKETS = 16
_STRING_ROWS = 1 << 13

_SENT = "chunk int, kind int, bucket int, ids binary, keys binary, before binary, after binary"
_VERDICTS = "chunk int, kind int, bucket int, verdicts binary"


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values, in log(width) steps."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Chunk:
    """The documents of a chunk in id order, as one run of bytes, and their phrases."""

    ids: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    at: np.ndarray  # where each trigger starts, ascending
    doc: np.ndarray
    trigger: np.ndarray
    phrase: np.ndarray
    first: np.ndarray  # the trigger with the same phrase in the smallest document

    @classmethod
    def parse(cls, table: pa.Table) -> Chunk:
        table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        text = table["text"].combine_chunks()
        if isinstance(text, pa.ChunkedArray):
            text = pa.concat_arrays(text.chunks)
        wide = pa.types.is_large_binary(text.type)
        bounds = np.frombuffer(text.buffers()[1], np.int64 if wide else np.int32)[text.offset :][: len(text) + 1]
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds.astype(np.int64) - int(bounds[0])
        starts, ends = bounds[:-1], bounds[1:]
        parts = [_parse_part(data, starts, ends, b) for b in range(0, len(data), PART_BYTES)]
        at, doc, trigger, phrase = (
            np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, t)
            for i, t in enumerate((np.int64, np.int64, np.uint32, np.uint64))
        )
        order = np.argsort(phrase, kind="stable")
        new = np.ones(len(order), bool)
        new[1:] = phrase[order][1:] != phrase[order][:-1]
        first = np.empty(len(order), np.int64)
        first[order] = order[new][np.cumsum(new) - 1]
        return cls(table["id"].to_numpy(), data, starts, ends, at, doc, trigger, phrase, first)

    def distinct(self) -> np.ndarray:
        """One trigger of each distinct phrase, that in the smallest document, in text order."""
        return np.flatnonzero(self.first == np.arange(len(self.first)))

    def texts(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes around triggers, and how many before and from each one belong to its document."""
        at, doc = self.at[own], self.doc[own]
        before = np.minimum(at - self.starts[doc], BEFORE).astype(np.uint8)
        after = np.minimum(self.ends[doc] - at, PASSAGE).astype(np.uint8)
        places = at[:, None] + np.arange(-BEFORE, PASSAGE)
        return self.data[np.clip(places, 0, len(self.data) - 1)], before, after

    def strings(self, own: np.ndarray) -> np.ndarray:
        """Fingerprints of the 50-byte strings around triggers, by how far each reaches back (0: not in the text)."""
        keys = np.zeros((len(own), BEFORE + 1), np.uint64)
        reach = np.arange(BEFORE + 1)
        begin = BEFORE - reach
        for start in range(0, len(own), _STRING_ROWS):
            part = own[start : start + _STRING_ROWS]
            text, before, after = self.texts(part)
            sums = np.zeros((len(part), BEFORE + PASSAGE + 1), np.uint64)
            np.cumsum(_CODES[text] * _POWERS[: BEFORE + PASSAGE], axis=1, out=sums[:, 1:])
            inside = (sums[:, begin + PASSAGE] - sums[:, begin]) * _INVERSES[begin]
            place = self.trigger[part].astype(np.uint64)[:, None] * np.uint64(64) + reach.astype(np.uint64)
            fits = (before[:, None] >= reach) & (after[:, None] >= PASSAGE - reach)
            keys[start : start + len(part)] = np.where(fits, _mixed(inside + _mixed(place)), 0)
        return keys


def _parse_part(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, begin: int) -> tuple:
    """Triggers that start in one part of a chunk, with the fingerprints of their phrases."""
    low, high = max(0, begin - _EDGE), min(len(data), begin + PART_BYTES + _EDGE)
    if high - low < PASSAGE:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint32, np.uint64))
    n = high - low
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data[low:high]] * _POWERS[:n], out=sums[1:])
    hashes = (sums[TRIGGER:] - sums[:-TRIGGER]) * _INVERSES[: n + 1 - TRIGGER]
    rank = (hashes >> np.uint64(32)).astype(np.uint32)
    lowest = np.pad(_sliding(rank, BEFORE + 1, np.minimum), BEFORE)
    at = np.flatnonzero(rank == _sliding(lowest, BEFORE + 1, np.maximum))
    at = at[(at + low >= begin) & (at + low < begin + PART_BYTES)]
    doc = np.searchsorted(ends, at + low, side="right")
    left = np.maximum(at - BEFORE, starts[doc] - low)
    right = np.minimum(at + PASSAGE, ends[doc] - low)
    whole = (at + TRIGGER <= right) & (right - left >= PASSAGE)
    at, doc, left, right = at[whole], doc[whole], left[whole], right[whole]
    inside = (sums[right] - sums[left]) * _INVERSES[left]
    place = ((at - left) * 64 + (right - at)).astype(np.uint64)
    return at + low, doc, (_mixed(hashes[at]) >> np.uint64(11)).astype(np.uint32), _mixed(inside + _mixed(place))


def _rows(rows: list[tuple], ddl: str) -> pa.Table:
    """A table from rows, typed by the DDL (int and binary columns)."""
    names = [part.split() for part in ddl.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    return pa.table({n: pa.array(c, kinds[k]) for (n, k), c in zip(names, columns, strict=True)})


def _joined(column: pa.ChunkedArray, kind) -> tuple[np.ndarray, np.ndarray]:
    """Packed arrays of all rows as one, and where each row's part ends."""
    parts = [np.frombuffer(x, kind) for x in column.to_pylist()]
    return np.concatenate(parts), np.cumsum([len(p) for p in parts])


def _dealt(keys: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    """The places of the keys that go to each bucket, in a fixed order."""
    bucket = keys % keys.dtype.type(buckets)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    return [(int(b), part) for b, part in zip(found, np.split(order, starts[1:]), strict=False)]


def _in_earlier_document(ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a smaller document holds the same key."""
    order = np.lexsort((ids, keys))
    new = np.ones(len(order), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    smallest = np.empty_like(ids)
    smallest[order] = ids[order][new][np.cumsum(new) - 1]
    return (ids > smallest).astype(np.uint8)


def _trigger_states(sizes: np.ndarray, triggers: np.ndarray, phrases: np.ndarray, crowded: int) -> np.ndarray:
    """How to compare the phrases of each trigger, from each chunk's number of them and one example."""
    order = np.lexsort((phrases, triggers))
    starts = np.flatnonzero(np.diff(triggers[order].astype(np.int64), prepend=-1))
    rows = np.diff(starts, append=len(order))
    total = np.add.reduceat(sizes[order], starts)
    several = (total > rows) | (phrases[order][starts] != phrases[order][starts + rows - 1])
    states = np.empty(len(order), np.uint8)
    states[order] = np.repeat(np.where(several, np.where(total > crowded, SPREAD, SHARED), ALONE), rows)
    return states


def _judge(table: pa.Table, crowded: int) -> pa.Table:
    """Answer what all chunks ask about the keys of one bucket."""
    kind = table["kind"][0].as_py()
    ids, ends = _joined(table["ids"], np.int64)
    if kind == TEXTS:
        verdicts = _compare_texts(ids, *(_joined(table[name], np.uint8)[0] for name in ("keys", "before", "after")))
    elif kind == TRIGGERS:
        verdicts = _trigger_states(ids, _joined(table["keys"], np.uint32)[0], _joined(table["before"], np.uint64)[0], crowded)
    else:
        verdicts = _in_earlier_document(ids, _joined(table["keys"], np.uint64)[0])
    rows = zip(table["chunk"].to_pylist(), table["bucket"].to_pylist(), np.split(verdicts, ends[:-1]), strict=True)
    return _rows([(c, kind, b, v.tobytes()) for c, b, v in rows], _VERDICTS)


def _ranked(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of fixed-width byte strings, and each one's common prefix with the one before."""
    width = strings.shape[1]
    padded = np.zeros((len(strings), -(-width // 8) * 8), np.uint8)
    padded[:, :width] = strings
    order = np.lexsort(padded.view(">u8").astype(np.uint64).T[::-1])
    ranked = strings[order]
    differ = np.ones((len(ranked), width + 1), bool)
    differ[1:, :width] = ranked[1:] != ranked[:-1]
    common = differ.argmax(axis=1)
    return order, common


def _compare_texts(ids: np.ndarray, text: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For each phrase, which of its 50-byte strings also start in an earlier document, as bits."""
    text = text.reshape(-1, BEFORE + PASSAGE)
    to_left, left_common = _ranked(text[:, :BEFORE][:, ::-1])
    to_right, right_common = _ranked(text[:, BEFORE:])
    bits = np.zeros(len(ids), np.uint32)
    left, right = np.empty(len(ids), np.int64), np.empty(len(ids), np.int64)
    for reach in range(BEFORE + 1):
        rest = PASSAGE - reach
        left[to_left] = np.cumsum(left_common < reach)
        right[to_right] = np.cumsum(right_common < rest)
        fits = np.flatnonzero((before >= reach) & (after >= rest))
        string = left[fits] * (len(ids) + 1) + right[fits]
        order = np.argsort(string)
        starts = np.flatnonzero(np.diff(string[order], prepend=-1))
        if not len(starts):
            continue
        smallest = np.minimum.reduceat(ids[fits][order], starts)
        sizes = np.diff(starts, append=len(order))
        earlier = ids[fits][order] > np.repeat(smallest, sizes)
        bits[fits[order[earlier]]] |= np.uint32(1 << reach)
    return bits


def _ask_about_phrases(number: int, chunk: Chunk, buckets: int) -> pa.Table:
    """Each distinct phrase of a chunk once, and how many of them each trigger has."""
    own = chunk.distinct()
    ids, phrases = chunk.ids[chunk.doc[own]], chunk.phrase[own]
    rows = [(number, PHRASES, b, ids[p].tobytes(), phrases[p].tobytes(), b"", b"") for b, p in _dealt(phrases, buckets)]
    triggers, example, sizes = np.unique(chunk.trigger[own], return_index=True, return_counts=True)
    for b, p in _dealt(triggers, buckets):
        rows.append((number, TRIGGERS, b, sizes[p].tobytes(), triggers[p].tobytes(), phrases[example[p]].tobytes(), b""))
    return _rows(rows, _SENT)


class Answers:
    """What a chunk was told, put back in the order in which it asked."""

    def __init__(self, chunk: Chunk, verdicts: pa.Table, buckets: int):
        self.chunk, self.buckets = chunk, buckets
        self.sent = {(r["kind"], r["bucket"]): r["verdicts"] for r in verdicts.to_pylist()}
        own = chunk.distinct()
        repeated = self.of(PHRASES, chunk.phrase[own]) > 0
        triggers = np.unique(chunk.trigger[own])
        state = self.of(TRIGGERS, triggers)[np.searchsorted(triggers, chunk.trigger[own])]
        self.repeated = own[repeated]
        #: new phrases that may repeat earlier text in part, by how they are compared
        self.together, self.spread = own[~repeated & (state == SHARED)], own[~repeated & (state == SPREAD)]

    def of(self, kind: int, keys: np.ndarray, buckets: int | None = None, dtype=np.uint8) -> np.ndarray:
        out = np.zeros(len(keys), dtype)
        for bucket, part in _dealt(keys, buckets or self.buckets):
            out[part] = np.frombuffer(self.sent[kind, bucket], dtype)
        return out

    def distinct_strings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct strings around crowded triggers, the smallest document of each, and where each one is."""
        keys, example, places = np.unique(self.chunk.strings(self.spread), return_index=True, return_inverse=True)
        docs = self.chunk.doc[self.spread]  # ascending, so the first example is in the smallest
        return keys, self.chunk.ids[docs[example // (BEFORE + 1)]], places.reshape(-1, BEFORE + 1)

    def ask_about_strings(self, number: int) -> pa.Table:
        """The texts around shared triggers, and the single strings around crowded ones."""
        rows, chunk = [], self.chunk
        for b, p in _dealt(chunk.trigger[self.together], self.buckets):
            text, before, after = chunk.texts(self.together[p])
            ids = chunk.ids[chunk.doc[self.together[p]]]
            rows.append((number, TEXTS, b, ids.tobytes(), text.tobytes(), before.tobytes(), after.tobytes()))
        if len(self.spread):
            keys, ids, _ = self.distinct_strings()
            rows += [(number, STRINGS, b, ids[p].tobytes(), keys[p].tobytes(), b"", b"") for b, p in _dealt(keys, self.buckets * _STRING_BUCKETS)]
        return _rows(rows, _SENT)

    def repeated_strings(self) -> np.ndarray:
        """For each trigger of the chunk, which strings around it start in an earlier document, as bits."""
        bits = np.zeros(len(self.chunk.at), np.uint32)
        bits[self.together] = self.of(TEXTS, self.chunk.trigger[self.together], dtype=np.uint32)
        if len(self.spread):
            keys, ids, places = self.distinct_strings()
            elsewhere = self.of(STRINGS, keys, self.buckets * _STRING_BUCKETS) > 0
            here = self.chunk.ids[self.chunk.doc[self.spread]][:, None] > ids[places]
            earlier = (elsewhere[places] | here) & (keys[places] != 0)
            bits[self.spread] = earlier @ (np.uint32(1) << np.arange(BEFORE + 1, dtype=np.uint32))
        return bits


def _repeated_runs(chunk: Chunk, answers: Answers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes to remove: document, begin and end."""
    later = chunk.ids[chunk.doc] > chunk.ids[chunk.doc[chunk.first]]
    repeated = np.zeros(len(chunk.at), bool)
    repeated[answers.repeated] = True
    whole = later | repeated[chunk.first]
    bits = np.where(whole, 0, answers.repeated_strings()[chunk.first])
    doc = chunk.doc[whole]
    begins = [np.maximum(chunk.at[whole] - BEFORE, chunk.starts[doc])]
    ends = [np.minimum(chunk.at[whole] + PASSAGE, chunk.ends[doc])]
    docs = [doc]
    some = np.flatnonzero(bits)
    for reach in range(BEFORE + 1):
        hit = some[(bits[some] >> np.uint32(reach)) & 1 == 1]
        begins.append(chunk.at[hit] - reach)
        ends.append(chunk.at[hit] - reach + PASSAGE)
        docs.append(chunk.doc[hit])
    begin, end, doc = np.concatenate(begins), np.concatenate(ends), np.concatenate(docs)
    if not len(begin):
        return doc, begin, end
    order = np.argsort(begin, kind="stable")
    begin, end, doc = begin[order], np.maximum.accumulate(end[order]), doc[order]
    new = np.ones(len(begin), bool)
    new[1:] = (begin[1:] > end[:-1]) | (doc[1:] != doc[:-1])
    starts = np.flatnonzero(new)
    return doc[starts], begin[starts], end[np.append(starts[1:], len(begin)) - 1]


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", crowded: int = CROWDED) -> DataFrame:
    """Cut every passage that an earlier document already holds.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``kept`` (the
    remaining UTF-8 bytes, joined) and ``removed`` (array of begin and end
    byte offsets, maximal and in order).  A null text is empty; a null id
    counts as larger than any other; rows with equal ids never remove each
    other's text; texts under 50 bytes stay whole; other columns are ignored.
    ``crowded`` changes how the work is spread, never the result.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST)).alias("id"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
    )
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks, buckets = size // CHUNK_BYTES + 1, size // BUCKET_BYTES + 1
    # every pass below asks for the same partitioning, so the texts are shuffled once
    chunked = rows.select(F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"), "id", "text")

    def ask_about_phrases(key: tuple, table: pa.Table) -> pa.Table:
        return _ask_about_phrases(key[0].as_py(), Chunk.parse(table), buckets)

    def ask_about_strings(key: tuple, table: pa.Table, verdicts: pa.Table) -> pa.Table:
        return Answers(Chunk.parse(table), verdicts, buckets).ask_about_strings(key[0].as_py())

    def judge(table: pa.Table) -> pa.Table:
        return _judge(table, crowded)

    def cut(table: pa.Table, verdicts: pa.Table) -> pa.Table:
        chunk = Chunk.parse(table)
        doc, begin, end = _repeated_runs(chunk, Answers(chunk, verdicts, buckets))
        first = np.searchsorted(doc, np.arange(len(chunk.ids) + 1))
        data, kept, removed = chunk.data.tobytes(), [], []
        for i, (start, stop) in enumerate(zip(chunk.starts.tolist(), chunk.ends.tolist(), strict=True)):
            runs = list(zip(begin[first[i] : first[i + 1]].tolist(), end[first[i] : first[i + 1]].tolist(), strict=True))
            edges = [start, *(x for run in runs for x in run), stop]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append([{"begin": a - start, "end": b - start} for a, b in runs])
        run_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        return pa.table(
            {"id": chunk.ids, "n_bytes": chunk.ends - chunk.starts, "kept": pa.array(kept, pa.binary()), "removed": pa.array(removed, run_type)}
        )

    texts = chunked.groupBy("chunk")
    judged = texts.applyInArrow(ask_about_phrases, _SENT).groupBy("kind", "bucket").applyInArrow(judge, _VERDICTS)
    compared = texts.cogroup(judged.groupBy("chunk")).applyInArrow(ask_about_strings, _SENT)
    compared = compared.groupBy("kind", "bucket").applyInArrow(judge, _VERDICTS)
    result = texts.cogroup(judged.unionByName(compared).groupBy("chunk")).applyInArrow(
        cut, "id long, n_bytes long, kept binary, removed array<struct<begin: long, end: long>>"
    )
    return result.select(F.nullif("id", F.lit(_LAST)).alias("doc_id"), "n_bytes", "kept", "removed")
