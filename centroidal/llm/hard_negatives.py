"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Anchors meet all rows in blocks: rows are dealt into shards, and the anchors
stream past each one.  The first pass finds every anchor's positives; the
second keeps, per shard and positive, the best negatives in its window.  What
is left is shuffled once by anchor and sorted by score, and a single run over
it opens a window at each positive and hands out the negatives that follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centroidal.llm.frames import saved
from centroidal.session import default_parallelism

#: Bytes of vectors in a shard, and scores that a task holds at once.
SHARD_BYTES = 64 << 20
SCORES_AT_ONCE = 1 << 22

_PAIR = "anchor_id long, vec_id long, score long"
_PAIR_NAMES = ["anchor_id", "vec_id", "score"]
_FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` with components ``floor(scale * x)``, for rows that can be scored.

    Left out are rows without id, label or vector, and vectors with a null,
    NaN or infinite component.  Of rows with one id, the smallest counts.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vector = F.transform(values, lambda x: F.floor(x * scale))
    named = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite)
    once = named.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector")).alias("row"))
    return once.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def _matrix(vectors: pa.Array, width: int, kind: type) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    ends = vectors.offsets.to_numpy()
    size = np.diff(ends)
    out = np.zeros((len(size), width), kind)
    out[np.arange(width) < size[:, None]] = vectors.values.to_numpy(zero_copy_only=False)[ends[0] : ends[-1]]
    return out


def _best(scores: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` highest-scored places ``among`` (ascending) the given ones; ties to the first."""
    own = scores[among]
    if len(own) > count:
        least = np.partition(own, len(own) - count)[len(own) - count]
        above = np.flatnonzero(own > least)
        own_best = np.concatenate([above, np.flatnonzero(own == least)[: count - len(above)]])
        among, own = among[own_best], own[own_best]
    return among[np.argsort(-own, kind="stable")]


def _score_in_blocks(vectors: DataFrame, anchors: DataFrame, width: int, exact: type, shards: int, choose: Callable) -> DataFrame:
    """Pairs that ``choose(scores, ids, labels, anchor)`` picks in each shard, for every anchor.

    ``anchors`` has the columns of ``vectors`` and ``windows``, which ``choose`` may use.
    """
    dealt = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"), "*", F.lit(None).cast("array<long>").alias("windows"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.lit(True).alias("asks"), "vec_id", "label", "vector", "windows")
    together = dealt.union(asked).repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("asks", "vec_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple] = []
        shard = None
        for batch in batches:
            asks = batch.column(1).to_numpy(zero_copy_only=False)
            cut = int(np.searchsorted(asks, True))
            ids, labels = (batch.column(i).to_numpy() for i in (2, 3))
            matrix = _matrix(batch.column(4), width, exact)
            if cut:
                parts.append((ids[:cut], labels[:cut], matrix[:cut]))
            if cut == len(asks) or not parts:
                continue
            if shard is None:
                shard = [np.concatenate(c) for c in zip(*parts, strict=True)]
            own_ids, own_labels, rows = shard
            windows = batch.column(5)
            step = max(1, SCORES_AT_ONCE // len(rows))
            for start in range(cut, len(asks), step):
                scores = (matrix[start : start + step] @ rows.T).astype(np.int64)
                found = []
                for i, own in enumerate(scores, start):
                    picked = choose(own, own_ids, own_labels, (ids[i], labels[i], windows[i].as_py()))
                    found.append((np.full(len(picked), ids[i]), own_ids[picked], own[picked]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found, strict=True)], _PAIR_NAMES)

    return together.mapInArrow(run, _PAIR)


def _hand_out(percent: int, count: int) -> Callable:
    """Negatives for every positive, from pairs sorted by anchor and falling score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []  # of the anchor at hand: [positive, score, negatives so far]
        for batch in batches:
            found = []
            for own, vec_id, score, negative in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != anchor:
                    anchor, windows = own, []
                if not negative:
                    windows.append([vec_id, score, 0])
                    continue
                windows = [w for w in windows if w[2] < count and 100 * score >= percent * w[1]]
                for window in windows:
                    window[2] += 1
                    found.append((own, window[0], window[2], vec_id, window[1], score))
            columns = list(zip(*found, strict=True)) or [[]] * 6
            kinds = [pa.int32() if i == 2 else pa.int64() for i in range(6)]
            names = [c.split()[0] for c in _FOUND.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return run


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """Negatives of each anchor's best positives: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, label, embedding``; ``is_anchor`` picks the anchors
    by id or label.  A score is the inner product of components rounded down to
    1/``scale``, as a whole number; missing components count as zero.  The
    positives of an anchor are its ``positives`` highest-scored other rows of
    its label; each gets the ``negatives`` highest-scored rows of other labels
    that score no more than it and at least ``percent`` of it.  Ties go to the
    smaller id.  ``whole_vectors`` says which rows take part.  An anchor
    without positives or negatives has no row.

    The work is the number of anchors times that of rows.  Raises if a score
    could exceed 64 bits.
    """
    spark = rows.sparkSession
    vectors = saved(whole_vectors(rows, scale), "vectors")
    largest = F.array_max(F.transform("vector", lambda x: F.abs(x).cast("double")))
    n, width, most = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(largest)).first()
    width, bound = max(width or 0, 1), (width or 0) * (most or 0.0) ** 2
    if bound >= 2.0**62 / 100:
        raise ValueError("vector components are too large for scores of 64 bits")
    exact = np.float64 if bound < 2**53 else np.int64  # doubles hold every partial sum, and multiply faster
    shards = max(default_parallelism(spark), -(-n * width * 8 // SHARD_BYTES))
    anchors = vectors.where(is_anchor)

    def positive(scores, ids, labels, anchor):
        return _best(scores, np.flatnonzero((labels == anchor[1]) & (ids != anchor[0])), positives)

    def negative(scores, ids, labels, anchor):
        other = np.flatnonzero((labels != anchor[1]) & (scores <= max(anchor[2])))
        own = scores[other]
        inside = [other[(own <= top) & (100 * own >= percent * top)] for top in anchor[2]]
        return np.unique(np.concatenate([_best(scores, among, negatives) for among in inside]))

    unasked = anchors.withColumn("windows", F.lit(None).cast("array<long>"))
    near = _score_in_blocks(vectors, unasked, width, exact, shards, positive)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "vec_id"))
    near = saved(near.withColumn("place", place).where(F.col("place") <= positives).drop("place"), "positives")
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("windows"))
    far = _score_in_blocks(vectors, anchors.join(windows, "vec_id"), width, exact, shards, negative)

    pairs = near.withColumn("negative", F.lit(False)).union(far.withColumn("negative", F.lit(True)))
    pairs = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.col("score").desc(), "negative", "vec_id")
    return pairs.mapInArrow(_hand_out(percent, negatives), _FOUND)
