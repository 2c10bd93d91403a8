"""How far two models group the same points alike."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from centroidal.operators.lloyd import PointSet, Vector, squared_distances


def label_pair_counts(points: PointSet, pairs: Mapping[int, tuple[Sequence[Vector], Sequence[Vector]]]) -> dict[int, np.ndarray]:
    """Rows under every pair of labels of two models: ``{key: counts[label of first, label of second]}``.

    Labels are those of the nearest centre, ties to the lowest id.  All pairs
    share one pass; a task returns one row per pair of labels it has met.
    """
    keys = sorted(pairs)
    models = [[np.array(centers, float) for centers in pairs[key]] for key in keys]
    dim = points.dim

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(first) * len(second)) for first, second in models]
        for batch in batches:
            for block in batch.column(0):
                rows = np.frombuffer(block.as_buffer(), float).reshape(-1, dim + 1)
                for total, (first, second) in zip(counts, models, strict=True):
                    label = squared_distances(rows, first).argmin(axis=1) * len(second) + squared_distances(rows, second).argmin(axis=1)
                    total += np.bincount(label, rows[:, dim], len(total))
        for i, total in enumerate(counts):
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), i)), pa.array(used), pa.array(total[used].astype(np.int64))], ["model", "pair", "n"])

    found = points.df.mapInArrow(run, "model long, pair long, n long").groupBy("model", "pair").agg(F.sum("n").alias("n"))
    tables = {key: np.zeros((len(first), len(second)), np.int64) for key, (first, second) in zip(keys, models, strict=True)}
    for row in found.collect():
        tables[keys[row["model"]]].flat[row["pair"]] = row["n"]
    return tables


def adjusted_rand_index(counts: np.ndarray) -> float:
    """Agreement of two labellings from their counts per pair of labels: 1 if equal, about 0 by chance.

    Only pairs of rows count, so cluster numbers do not matter.  Two
    labellings that both put all rows in one cluster agree fully.
    """

    def pairs(sizes: np.ndarray) -> int:
        return sum(int(n) * (int(n) - 1) // 2 for n in sizes.ravel())

    together, first, second, whole = pairs(counts), pairs(counts.sum(axis=1)), pairs(counts.sum(axis=0)), pairs(counts.sum())
    if first == second == whole:
        return 1.0
    chance = first * second / whole
    most = (first + second) / 2
    return 1.0 if most == chance else (together - chance) / (most - chance)
