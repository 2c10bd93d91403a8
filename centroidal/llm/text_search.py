"""Exact BM25 search for a set of queries, with block-max WAND pruning.

The documents are dealt into shards, each with an inverted index.  In a shard,
the postings of a query's rare words are added up directly.  For its frequent
words every block of documents keeps the highest score each word reaches in
it, and a block is only scored for the queries whose bound there (what the rare
words gave, plus those highest scores) reaches their k-th best score so far.
Blocks are visited by falling bound, and a task carries its best documents from
shard to shard, so the threshold rises early.  Word and length statistics are
those of all documents, so the tasks' best can be merged into the exact answer.

The query set may grow with the documents.  It is answered in parts of bounded
size, each in one pass over the stored index; no part holds more than
``QUERY_BYTES``, about.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centroidal.llm.frames import TEXTS_PER_CALL, saved

K1, B = 1.2, 0.75
SHARD_DOCS = 8192
#: Documents whose postings share an upper bound.
BLOCK_DOCS = 128
#: A word is frequent in a shard if more than one in so many of its documents hold it.
FREQUENT = 20
#: Queries scored together, and those of them whose rare words are added up at once.
BATCH = 256
ADDED_AT_ONCE = 32
#: Pairs of a query and a document whose exact score is worked out at once.
PAIRS_AT_ONCE = 4096
#: Bytes of packed queries that one pass over the index answers; more queries take more passes.
QUERY_BYTES = 16 << 20
#: Scores that differ by less are ties; sums in another order differ in their last digits.
DIGITS = 9

_INDEX = "ids binary, sizes binary, words binary, begins binary, docs binary, times binary, length long"
_QUERIES = "query_id long, draw long, words binary, times binary"
_FOUND = "query_id long, draw long, doc_id long, score double"
_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters and digits."""
    return _WORD.findall((text or "").lower().replace("_", " "))


def _codes(words: list[str]) -> np.ndarray:
    """64-bit hashes that stand for words."""
    return np.fromiter((xxhash.xxh64_intdigest(w.encode()) for w in words), np.uint64, len(words)).view(np.int64)


def _expanded(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All places of runs given by where they begin and how long they are."""
    places = np.repeat(begins - np.cumsum(counts) + counts, counts)
    places += np.arange(len(places))
    return places


def _alike(word: np.ndarray, docs: np.ndarray, times: np.ndarray, count: int) -> np.ndarray:
    """An order that puts documents with the same commonest word together, so that a block's bounds are tight."""
    ranked = np.sort(docs << 48 | np.minimum(times, 2**20 - 1) << 28 | word)
    last = np.flatnonzero(np.diff(ranked >> 48, append=-1))
    commonest = np.zeros(count, np.int64)
    commonest[ranked[last] >> 48] = ranked[last] & 2**28 - 1
    return np.argsort(commonest, kind="stable")


def _shard(batch: pa.RecordBatch) -> dict:
    """Postings of some documents, sorted by word."""
    vocabulary: dict[str, int] = defaultdict(count().__next__)
    sizes, places = [], []
    for start in range(0, batch.num_rows, TEXTS_PER_CALL):
        for text in batch["text"].slice(start, TEXTS_PER_CALL).to_pylist():
            words = words_of(text)
            sizes.append(len(words))
            places.append(np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words)))
    codes = _codes(list(vocabulary))
    order = np.argsort(codes)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    postings, times = np.unique(rank[np.concatenate(places)] * len(sizes) + owner, return_counts=True)
    word, docs = np.divmod(postings, len(sizes))
    alike = _alike(word, docs, times, len(sizes))
    place = np.empty_like(alike)
    place[alike] = np.arange(len(alike))
    return {
        "ids": batch["id"].to_numpy()[alike].tobytes(),
        "sizes": np.array(sizes, np.int32)[alike].tobytes(),
        "words": codes[order].tobytes(),
        "begins": np.searchsorted(word, np.arange(len(codes) + 1)).astype(np.int32).tobytes(),
        "docs": place[docs].astype(np.uint16).tobytes(),
        "times": times.astype(np.int32).tobytes(),
        "length": sum(sizes),
    }


def _index_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SHARD_DOCS):
            yield pa.RecordBatch.from_pylist([_shard(batch.slice(start, SHARD_DOCS))])


def _count_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each shard hold each word."""
    for batch in batches:
        for row in batch.to_pylist():
            yield pa.RecordBatch.from_pydict({"word": np.frombuffer(row["words"], np.int64), "docs": np.diff(np.frombuffer(row["begins"], np.int32)).astype(np.int64)})


def _pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_PER_CALL):
            part = batch.slice(start, TEXTS_PER_CALL)
            counts = [Counter(words_of(t)) for t in part["text"].to_pylist()]
            words = pa.array([_codes(list(c)).tobytes() for c in counts], pa.binary())
            times = pa.array([np.array(list(c.values()), np.int32).tobytes() for c in counts], pa.binary())
            yield pa.RecordBatch.from_arrays([part["id"], part["draw"], words, times], ["query_id", "draw", "words", "times"])


class Queries:
    """A bounded part of the queries: their words as places in one vocabulary, with weights."""

    def __init__(self, table: pa.Table):
        self.ids, self.draws = table["query_id"].to_numpy(), table["draw"].to_numpy()
        words = np.frombuffer(b"".join(table["words"].to_pylist()), np.int64)
        self.vocabulary, self.words = np.unique(words, return_inverse=True)
        self.weights = np.frombuffer(b"".join(table["times"].to_pylist()), np.int32).astype(float)
        self.begins = np.cumsum([0, *(len(w) // 8 for w in table["words"].to_pylist())])

    def weigh(self, holders: pa.Table, total: int) -> None:
        """Weight each word by how few of all ``total`` documents hold it."""
        holding = np.zeros(len(self.vocabulary))
        holding[np.searchsorted(self.vocabulary, holders["word"].to_numpy())] = holders["docs"].to_numpy()
        self.weights *= np.log1p((total - holding + 0.5) / (holding + 0.5))[self.words]
        self._put_alike_together(holding)

    def _put_alike_together(self, holding: np.ndarray) -> None:
        """Order the queries by their commonest word, so that those scored together ask for the same words and blocks."""
        sizes = np.diff(self.begins)
        ranked = holding.astype(np.int64)[self.words] << 32 | self.words
        order = np.argsort(np.maximum.reduceat(ranked, self.begins[:-1]) & 2**32 - 1, kind="stable") if len(ranked) else np.zeros(0, np.int64)
        posting = _expanded(self.begins[order], sizes[order])
        self.ids, self.draws, self.words, self.weights = self.ids[order], self.draws[order], self.words[posting], self.weights[posting]
        self.begins = np.cumsum([0, *sizes[order]])


class Shard:
    """The part of a shard's index that a set of queries asks for."""

    def __init__(self, row: dict, vocabulary: np.ndarray, mean: float):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.docs = np.frombuffer(row["docs"], np.uint16)
        sizes, times = np.frombuffer(row["sizes"], np.int32), np.frombuffer(row["times"], np.int32)
        self.scores = times * (K1 + 1) / (times + (K1 * (1 - B + B * sizes / mean))[self.docs])
        words, begins = np.frombuffer(row["words"], np.int64), np.frombuffer(row["begins"], np.int32)
        at = np.searchsorted(words, vocabulary)
        held = np.append(words, 0)[at] == vocabulary
        held &= at < len(words)
        at[~held] = 0
        self.begins = begins[at].astype(np.int64)
        self.counts = np.where(held, np.append(begins, begins[-1])[at + 1] - self.begins, 0)
        self.blocks = -(-len(self.ids) // BLOCK_DOCS)
        frequent = np.flatnonzero(self.counts * FREQUENT > len(self.ids))
        self.column = np.full(len(vocabulary), -1)
        self.column[frequent] = np.arange(len(frequent))
        posting = _expanded(self.begins[frequent], self.counts[frequent])
        #: scores of the frequent words by document, exact and in single precision
        self.exact = np.zeros((self.blocks * BLOCK_DOCS, len(frequent)))
        self.exact[self.docs[posting], np.repeat(np.arange(len(frequent)), self.counts[frequent])] = self.scores[posting]
        self.table = self.exact.astype(np.float32)
        #: share by which a sum in single precision can be off, as all its terms are positive
        self.slack = (len(frequent) + 16) * 2.0**-23
        self.highest = self.table.reshape(self.blocks, BLOCK_DOCS, len(frequent)).max(axis=1)

    def search(self, owner: np.ndarray, words: np.ndarray, weights: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, id and score of all documents that may be among a query's k best.

        ``least`` holds each query's k-th best score so far and is raised.
        """
        column = self.column[words]
        often = column >= 0
        columns, place = np.unique(column[often], return_inverse=True)
        asked = np.zeros((len(least), len(columns)))
        asked[owner[often], place] = weights[often]
        table = self.table[:, columns]
        rare = np.flatnonzero(~often & (self.counts[words] > 0))
        width = self.blocks * BLOCK_DOCS
        sums = np.empty(len(least) * width)
        for start in range(0, len(least), ADDED_AT_ONCE):
            part = rare[slice(*np.searchsorted(owner[rare], (start, start + ADDED_AT_ONCE)))]
            counts = self.counts[words[part]]
            posting = _expanded(self.begins[words[part]], counts)
            given = self.scores[posting]
            given *= np.repeat(weights[part], counts)
            cell = np.repeat((owner[part] - start) * width, counts)
            cell += self.docs[posting]
            own = sums[start * width : (start + ADDED_AT_ONCE) * width]
            own[:] = np.bincount(cell, given, len(own))
        rough, rough_asked = sums.astype(np.float32).reshape(len(least), self.blocks, BLOCK_DOCS), asked.astype(np.float32)
        bounds = rough.max(axis=2) + rough_asked @ self.highest[:, columns].T

        def floor(of: np.ndarray) -> np.ndarray:
            """What a rough score must reach for the exact one to be among the best."""
            return np.maximum(least[of] * (1 - self.slack) - 0.1**DIGITS, 1e-30).astype(np.float32)[:, None]

        found = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))]
        for block in np.argsort(-bounds.max(axis=0), kind="stable").tolist():
            alive = np.flatnonzero(bounds[:, block] >= floor(np.arange(len(least)))[:, 0])
            if not len(alive):
                continue
            first = block * BLOCK_DOCS
            weighed = rough_asked if len(alive) == len(asked) else rough_asked[alive]
            scores = rough[alive, block] + weighed @ table[first : first + BLOCK_DOCS].T
            near = scores >= floor(alive)
            many = np.flatnonzero(np.count_nonzero(near, axis=1) >= k)
            if len(many):
                least[alive[many]] = np.maximum(least[alive[many]], np.partition(scores[many], -k, axis=1)[:, -k] * (1 - self.slack))
                near[many] = scores[many] >= floor(alive[many])
            query, doc = np.nonzero(near)
            found.append((alive[query].astype(np.int32), (first + doc).astype(np.int32), scores[query, doc]))
        query, doc, scores = (np.concatenate(part) for part in zip(*found, strict=True))
        order = np.lexsort((-scores, query))
        last = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) == k - 1]
        least[query[last]] = np.maximum(least[query[last]], scores[last] * (1 - self.slack))
        near = scores >= floor(query)[:, 0]
        query, doc = query[near], doc[near]
        exact = sums[query * width + doc]
        for start in range(0, len(query), PAIRS_AT_ONCE):
            part = slice(start, start + PAIRS_AT_ONCE)
            exact[part] += np.einsum("ij,ij->i", asked[query[part]], self.exact[doc[part, None], columns])
        return query, self.ids[doc], np.round(exact, DIGITS)


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best of each query, by falling score and then by id."""
    order = np.lexsort((ids, -scores, query))
    ranked = query[order]
    top = order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]
    return query[top], ids[top], scores[top]


def _answer(index: DataFrame, queries: Queries, mean: float, k: int) -> DataFrame:
    """Best documents of each task for a bounded part of the queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = range(0, len(queries.ids), BATCH)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)) for _ in starts]
        least = np.zeros(len(queries.ids))
        for batch in batches:
            for i in range(batch.num_rows):
                shard = Shard(batch.slice(i, 1).to_pylist()[0], queries.vocabulary, mean)
                for n, start in enumerate(starts):
                    begins = queries.begins[start : start + BATCH + 1]
                    part = slice(begins[0], begins[-1])
                    lowest = least[start : start + BATCH]
                    owner = np.repeat(np.arange(len(lowest)), np.diff(begins))
                    found = shard.search(owner, queries.words[part], queries.weights[part], lowest, k)
                    query, ids, scores = (np.concatenate(both) for both in zip(best[n], found, strict=True))
                    near = scores >= lowest[query]
                    best[n] = query, ids, scores = _best(query[near], ids[near], scores[near], k)
                    full = np.flatnonzero(np.bincount(query, minlength=len(lowest)) == k)
                    lowest[full] = scores[np.searchsorted(query, full, side="right") - 1]
        for start, (query, ids, scores) in zip(starts, best, strict=True):
            yield pa.RecordBatch.from_pydict({"query_id": queries.ids[start + query], "draw": queries.draws[start + query], "doc_id": ids, "score": scores})

    return index.drop("length").mapInArrow(search, _FOUND)


def search_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", query_id: str = "query_id", query: str = "query"
) -> DataFrame:
    """The k documents with the highest BM25 score for each query.

    Returns ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal
    scores are ranked by id.  Only documents that share a word with the query
    are returned, so null and empty texts never are, and an empty query has no
    rows.  A repeated word counts as often as the query holds it.  Equal query
    rows are one query; different texts under one id are ranked separately.
    Rows with a null id are left out.  Ids are integers.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_id).cast("long").alias("id"), F.coalesce(F.col(query), F.lit("")).alias("text")).where("id is not null")
    asked = asked.withColumn("draw", F.xxhash64("id", "text")).mapInArrow(_pack_queries, _QUERIES).where(F.length("words") > 0)
    asked = saved(asked.dropDuplicates(["query_id", "draw"]), "queries")
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    index = saved(rows.mapInArrow(_index_documents, _INDEX), "index")
    holders = saved(index.select("words", "begins").mapInArrow(_count_holders, "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs")), "holders")
    total, length = index.agg(F.sum(F.length("ids") / 8), F.sum("length")).first()
    mean = max((length or 0) / max(total or 0, 1), 1e-9)
    passes = (asked.agg(F.sum(F.length("words") + F.length("times"))).first()[0] or 0) // QUERY_BYTES + 1
    found = []
    for part in range(passes):
        share = Queries(asked.where(F.pmod("draw", F.lit(passes)) == part).toArrow())
        wanted = spark.createDataFrame(pa.table({"word": share.vocabulary}), "word long")
        share.weigh(holders.join(F.broadcast(wanted), "word").toArrow(), total or 0)
        found.append(_answer(index, share, mean, k))
    best = Window.partitionBy("query_id", "draw").orderBy(F.desc("score"), "doc_id")
    merged = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return merged.select("query_id", "rank", "doc_id", "score")
