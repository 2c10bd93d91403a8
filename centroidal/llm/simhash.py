"""Near-duplicate groups by SimHash fingerprints and pigeonring filtering.

A fingerprint is a ring of segments.  If two fingerprints differ in at most
``d`` of 64 bits, then from some segment on, every run of ``l`` consecutive
segments differs in at most ``l * d / segments`` bits: averages cannot all be
above the mean, whichever run is taken.  The first part of such a chain has a
budget below one bit, so it must agree exactly and serves as a join key; the
budgets of the longer runs prune the candidates before the full distance is
computed.  Equal fingerprints are one entry, however many documents share it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centroidal.llm.components import connected_components
from centroidal.llm.frames import add_text_results, saved

SEED = 42
#: Segments of the 64-bit ring; with 2 bits of difference, chains agree in 28 bits.
SEGMENTS = 16

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, as a signed number; zero without words."""
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start : start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle: int, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (long): ASCII letters lower-cased, words split at ASCII white space."""
    return add_text_results(docs, "fingerprint long", lambda: lambda texts: [[fingerprint(t, shingle) for t in texts]], text, keep)


def _rotated(bits: Column, by: int) -> Column:
    return F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by)) if by else bits


def near_pairs(prints: DataFrame, distance: int, segments: int = SEGMENTS) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of distinct fingerprints that differ in 1 to ``distance`` bits."""
    width = 64 // segments
    budgets = [length * distance // segments for length in range(segments + 1)]
    exact = budgets.count(0) - 1
    if 64 % segments or exact < 1:
        raise ValueError("segments must divide 64 and be more than the distance")
    chains = F.explode(F.array(*[F.struct(F.lit(i).alias("start"), _rotated(F.col("fingerprint"), i * width).alias("ring")) for i in range(segments)]))
    ring = prints.select("fingerprint", chains.alias("chain")).select(
        "fingerprint", "chain.*", F.shiftrightunsigned("chain.ring", 64 - exact * width).alias("key")
    )
    left, right = ring.alias("l"), ring.alias("r")
    differing = F.col("l.ring").bitwiseXOR(F.col("r.ring"))
    # of the runs that share a budget, the longest decides
    longest = [n for n in range(exact + 1, segments + 1) if n == segments or budgets[n + 1] > budgets[n]]
    within = [F.bit_count(F.shiftrightunsigned(differing, 64 - n * width)) <= budgets[n] for n in longest]
    met = (F.col("l.start") == F.col("r.start")) & (F.col("l.key") == F.col("r.key")) & (F.col("l.fingerprint") < F.col("r.fingerprint"))
    for test in within:
        met = met & test
    return left.join(right, met).select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, distance: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of up to ``distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest id in the group.  Null and empty texts
    and texts of white space share fingerprint zero and so one group.  Null
    ids stay null and never name a group unless it has no other id.
    """
    marked = saved(with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle, keep=["doc_id"]), "fingerprints")
    prints = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "prints")
    roots = connected_components(near_pairs(prints.select("fingerprint"), distance))
    linked = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = linked.select("fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    heads = linked.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = saved(linked.join(heads, "root").select("fingerprint", "component_id"), "groups")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Rows with equal ids are one document, of which one row stays.  Rows
    without an id cannot be told apart and all stay.  Columns are unchanged.
    """
    named = docs.where(F.col(doc_id).isNotNull())
    groups = near_duplicate_groups(named, shingle, distance, doc_id, text)
    heads = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__head"))
    kept = named.join(heads, named[doc_id] == F.col("__head"), "left_semi")
    first = F.row_number().over(Window.partitionBy(doc_id).orderBy(doc_id))
    return kept.withColumn("__copy", first).where("__copy = 1").drop("__copy").unionByName(docs.where(F.col(doc_id).isNull()))
