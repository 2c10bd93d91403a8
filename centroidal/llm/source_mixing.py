"""Mixing sources to target weights by Pfair scheduling.

Each source is cut into blocks.  A source with weight w owes its j-th block
between slot ``(j-1)/w`` (its release) and ``j/w`` (its deadline).  Filling
every slot with the released block that has the earliest deadline meets all
of them, so at any point a source is less than one block off its weight.

When a source runs out, the others go on in their proportions and their
blocks fall due sooner, until all rows are placed.  The slots are worked out
for the whole run from the exact weights and one row count per source, so no
rounding adds up.  They are written stretch by stretch, and what is carried on
is at most one block per source, so the schedule is never held as a whole.
Every row then looks up the slot of its block in the written table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.session import new_work_dir

BLOCK_ROWS = 32
#: Rows of a source that one task numbers, about.
NUMBERED_ROWS = 10_000
#: Blocks of a source whose slots are stored in one row.
STORED_BLOCKS = 256
#: Slots that are worked out and written at once.
STRETCH_SLOTS = 1 << 20

#: A time this close to a whole slot counts as whole; covers the error of floating-point sums.
_NEAR = 1e-6


def pfair_stretches(blocks: Mapping[str, int], weights: Mapping[str, float] | None = None, slots: int = STRETCH_SLOTS) -> Iterator[dict[str, np.ndarray]]:
    """For each stretch of so many slots, those of every source's next blocks, in order.

    By default a source weighs as its number of blocks.  Takes about a
    microsecond per block, and memory for one stretch and the sources.
    """
    names = [name for name, n in blocks.items() if n]
    if not names:
        return
    counts = np.array([blocks[name] for name in names], np.int64)
    rates = np.array([(weights or blocks)[name] for name in names], float)
    rates /= rates.sum()

    # a source with rate r has j blocks due when the clock shows j / r; the clock runs faster when sources have run out
    ends = np.sort(counts / rates)
    by_end = np.argsort(counts / rates)
    gone = np.append(0, np.cumsum(counts[by_end]))
    going = np.append(np.cumsum(rates[by_end][::-1])[::-1], 0.0)

    def filled(clock: np.ndarray) -> np.ndarray:
        over = np.searchsorted(ends, clock)
        return gone[over] + clock * going[over]

    total, released = int(counts.sum()), np.zeros(len(names), np.int64)
    source, block = np.zeros(0, np.int64), np.zeros(0, np.int64)  # released, but not placed yet
    for begin in range(0, total, slots):
        size = min(slots, total - begin)
        clock = np.interp(begin + size, np.append(0, filled(ends)), np.append(0, ends))
        coming = np.minimum(counts, np.ceil(rates * clock).astype(np.int64) + 1) if begin + size < total else counts
        n = np.maximum(coming - released, 0)
        new_source = np.repeat(np.arange(len(names)), n)
        new_block = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - released, n)
        release = np.floor(filled(new_block / rates[new_source]) + _NEAR).astype(np.int64) - begin
        order = np.argsort(release, kind="stable")
        order = order[: max(np.count_nonzero(release < size), size - len(source))]
        released += np.bincount(new_source[order], minlength=len(names))
        release = np.append(np.zeros(len(source), np.int64), release[order])
        source, block = np.append(source, new_source[order]), np.append(block, new_block[order])

        due = (block + 1) / rates[source]
        by_deadline = np.lexsort((source, due, np.ceil(filled(due) - _NEAR)))
        urgency = np.empty_like(by_deadline)
        urgency[by_deadline] = np.arange(len(urgency))
        chosen = by_deadline[_earliest_deadlines(urgency.tolist(), np.searchsorted(release, np.arange(size), side="right"))]
        by_source = np.argsort(source[chosen], kind="stable")
        bounds = np.searchsorted(source[chosen][by_source], np.arange(1, len(names)))
        yield dict(zip(names, np.split(begin + by_source, bounds), strict=True))
        source, block = np.delete(source, chosen), np.delete(block, chosen)


def _earliest_deadlines(urgency: list[int], released: np.ndarray) -> list[int]:
    """For each slot the most urgent block that is released by then and not placed yet."""
    ready: list[int] = []
    chosen, at = [], 0
    for until in np.maximum(released, np.arange(1, len(released) + 1)).tolist():
        for i in range(at, until):
            heapq.heappush(ready, urgency[i])
        at = max(at, until)
        chosen.append(heapq.heappop(ready))
    return chosen


def pfair_slots(blocks: Mapping[str, int], weights: Mapping[str, float] | None = None, slots: int = STRETCH_SLOTS) -> dict[str, np.ndarray]:
    """Slots of each source's blocks, in order, for a schedule that fits in memory."""
    stretches = list(pfair_stretches(blocks, weights, slots))
    return {name: np.concatenate([stretch[name] for stretch in stretches]) for name in (stretches[0] if stretches else ())}


def _stored_slots(spark: SparkSession, stretches: Iterable[Mapping[str, np.ndarray]]) -> DataFrame:
    """Write the slots as they come, ``STORED_BLOCKS`` of a source in a row, and read them back."""
    path = new_work_dir(spark, "slots")
    kinds = {"source": pa.string(), "stretch": pa.int64(), "slots": pa.list_(pa.int64())}
    waiting: dict[str, np.ndarray] = {}
    written: dict[str, int] = {}

    def write(rows: list[tuple]) -> None:
        table = pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds.items())})
        spark.createDataFrame(table).write.mode("append").parquet(path)

    for stretch in stretches:
        rows = []
        for name, own in stretch.items():
            own = np.append(waiting.get(name, own[:0]), own)
            whole, first = len(own) // STORED_BLOCKS, written.get(name, 0)
            rows += [(name, first + i, own[i * STORED_BLOCKS : (i + 1) * STORED_BLOCKS]) for i in range(whole)]
            waiting[name], written[name] = own[whole * STORED_BLOCKS :], first + whole
        if rows:
            write(rows)
    write([(name, written[name], own) for name, own in waiting.items() if len(own)])
    return spark.read.schema("source string, stretch long, slots array<long>").parquet(path)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    power: float = 0.5,
    block_rows: int = BLOCK_ROWS,
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Give every row its place in a mixture of the sources.

    Adds ``mix_slot``, the place of the row's block, and ``mix_place``, its
    place in the block; sorted by both, any stretch of the rows holds the
    sources by weight.  ``weights`` are positive and name every source; by
    default a source weighs as its row count to ``power``, which keeps the
    largest from crowding out the rest.  No row is dropped or repeated.
    Rows without a source form one (weight key None).  Within a source the
    order is a shuffle by the hash of the id; equal ids keep any order.
    Columns of the two names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix_slot", "mix_place")
    named = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    parts = docs.count() // NUMBERED_ROWS + 1
    rows = docs.select(F.struct("*").alias("row"), named.alias("source"), F.col(doc_id).alias("id"), F.xxhash64(doc_id).alias("draw"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("draw"), F.lit(parts)))

    sizes = rows.groupBy("source", "part").count()
    before = F.sum("count").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("source", "part", F.coalesce(before, F.lit(0)).alias("before"))
    counts = {r[0]: r[1] for r in sizes.groupBy("source").agg(F.sum("count")).collect()}
    if weights is None:
        shares = {name: n**power for name, n in counts.items()}
    else:
        shares = {"" if name is None else f"={name}": w for name, w in weights.items()}
        if missing := [name for name in counts if shares.get(name, 0) <= 0]:
            raise ValueError(f"sources without a positive weight: {missing[:5]}")
    stored = _stored_slots(spark, pfair_stretches({name: -(-n // block_rows) for name, n in counts.items()}, shares))

    order = Window.partitionBy("source", "part").orderBy("draw", "id")
    numbered = rows.withColumn("place", F.row_number().over(order) - 1).join(offsets, ["source", "part"])
    place = F.col("place") + F.col("before")
    placed = numbered.withColumns({"block": F.floor(place / block_rows).cast("long"), "mix_place": F.pmod(place, F.lit(block_rows)).cast("int")})
    placed = placed.withColumn("stretch", F.floor(F.col("block") / STORED_BLOCKS).cast("long")).join(stored, ["source", "stretch"])
    slot = F.get("slots", F.pmod("block", F.lit(STORED_BLOCKS)).cast("int"))
    return placed.select("row.*", slot.alias("mix_slot"), "mix_place")
