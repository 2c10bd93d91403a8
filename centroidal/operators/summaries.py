"""Small summaries of many points, from which the error of any model can be told.

A summary row stands for points that lie close together: how many, their mean,
and their squared deviations per dimension.  Summaries of parts are merged like
points, so they are built where the points are, in rounds, and kept current
with new points alone.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.operators.lloyd import Vector, squared_distances
from centroidal.sources.sinks import written

#: Summary rows of a group.
ROWS = 2000
#: Rows that a task gathers before it condenses them, and parts merged at once.
GATHERED = 100_000
PARTS_AT_ONCE = 32

_SUMMARY = "n long, center array<double>, scatter array<double>"
_NAMES = ["n", "center", "scatter"]


def condense(n: np.ndarray, center: np.ndarray, scatter: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """At most ``rows`` rows for the given ones: the row of most error is cut in two again and again.

    A cut runs at the mean of the dimension that varies most, so a rare huge
    value soon has a row of its own.
    """

    def merged(own: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        total = n[own].sum()
        mean = n[own] @ center[own] / total
        return total, mean, scatter[own].sum(axis=0) + n[own] @ np.square(center[own] - mean)

    def entry(own: np.ndarray) -> tuple:
        row = merged(own)
        spread = n[own] @ np.square(center[own] - row[1])  # what further cuts can still save
        return (-float(spread.sum()), int(own[0]), own, row, int(spread.argmax()))

    todo, done = ([entry(np.arange(len(n)))] if len(n) else []), []
    while todo and len(todo) + len(done) < rows:
        error, _, own, row, widest = heapq.heappop(todo)
        low = center[own, widest] <= row[1][widest]
        if not error or low.all() or not low.any():
            done.append(row)
            continue
        heapq.heappush(todo, entry(own[low]))
        heapq.heappush(todo, entry(own[~low]))
    columns = list(zip(*done, *[e[3] for e in todo], strict=True))
    if not columns:
        return n, center, scatter
    return tuple(np.array(c) for c in columns)


def _read(table: pa.Table | pa.RecordBatch, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    def matrix(name: str) -> np.ndarray:
        column = table.column(name)
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)

    return table.column("n").to_numpy(), matrix("center"), matrix("scatter")


def _columns(rows: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[pa.Array]:
    return [pa.array(rows[0], pa.int64()), *[pa.array(list(c), pa.list_(pa.float64())) for c in rows[1:]]]


def merge_summaries(parts: DataFrame, group: str, dim: int, rows: int = ROWS) -> DataFrame:
    """``group, n, center, scatter``: one summary per group from summaries ``part`` = 0, 1, ... of it.

    Parts are merged ``PARTS_AT_ONCE`` at a time, so no task reads more than
    those, however many there are.
    """
    kind = dict(parts.dtypes)[group]

    def merge(table: pa.Table) -> pa.Table:
        found = _columns(condense(*_read(table, dim), rows))
        same = [pa.repeat(table.column(c)[0], len(found[0])) for c in (group, "part")]
        return pa.table([*same, *found], [group, "part", *_NAMES])

    while True:
        parts = parts.withColumn("part", F.floor(F.col("part") / PARTS_AT_ONCE).cast("long")).select(group, "part", *_NAMES)
        parts = written(parts.groupBy(group, "part").applyInArrow(merge, f"{group} {kind}, part long, {_SUMMARY}"), "summaries")
        if not parts.agg(F.max("part")).first()[0]:
            return parts.drop("part")


def summarise(points: DataFrame, group: str, dim: int, rows: int = ROWS) -> DataFrame:
    """``group, n, center, scatter``: at most ``rows`` rows for the points (``features``) of every group."""
    kind = dict(points.dtypes)[group]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[object, list] = {}

        def add(key: object, more: tuple) -> None:
            own = held.setdefault(key, [])
            own.append(more)
            if sum(len(m[0]) for m in own) > GATHERED:
                held[key] = [condense(*[np.concatenate(c) for c in zip(*own, strict=True)], rows)]

        for batch in batches:
            keys = batch.column(0).dictionary_encode()
            x = np.column_stack([c.to_numpy() for c in batch.columns[1:]])
            code = keys.indices.fill_null(-1).to_numpy()
            for own in np.unique(code):
                part = x[code == own]
                add(None if own < 0 else keys.dictionary[own], (np.ones(len(part), np.int64), part, np.zeros_like(part)))
        for key, own in held.items():
            found = _columns(condense(*[np.concatenate(c) for c in zip(*own, strict=True)], rows))
            same = pa.nulls(len(found[0]), batch.schema.types[0]) if key is None else pa.repeat(key, len(found[0]))
            yield pa.RecordBatch.from_arrays([same, *found], [group, *_NAMES])

    coordinates = [F.get("features", i).alias(f"x{i}") for i in range(dim)]
    parts = points.select(group, *coordinates).mapInArrow(gather, f"{group} {kind}, {_SUMMARY}")
    return merge_summaries(written(parts.withColumn("part", F.spark_partition_id()), "summaries"), group, dim, rows)


def summarised_error(summaries: DataFrame, group: str, models: Mapping[int, Sequence[Vector]]) -> DataFrame:
    """``group, set_id, n, sse`` of every model, from summaries alone.

    The points of a row count as nearest to the same centre; where they are
    not, the error is told slightly too high.
    """
    kind = dict(summaries.dtypes)[group]
    centers = {key: np.array(cs, float) for key, cs in models.items()}
    dim = len(next(iter(models.values()))[0])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, center, scatter = _read(batch, dim)
            for key, cs in centers.items():
                error = n * squared_distances(center, cs).min(axis=1) + scatter.sum(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.full(len(n), key)), pa.array(n), pa.array(error)], [group, "set_id", "n", "sse"])

    rows = summaries.select(group, *_NAMES).mapInArrow(judge, f"{group} {kind}, set_id long, n long, sse double")
    return rows.groupBy(group, "set_id").agg(F.sum("n").alias("n"), F.sum("sse").alias("sse"))
