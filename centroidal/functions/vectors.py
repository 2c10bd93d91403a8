"""Column expressions over feature vectors.

Vectors arrive as ``array<double>`` columns.  For the hot loops they are
unrolled into one scalar double column per dimension, so that distances are
plain arithmetic that whole-stage code generation compiles, instead of array
lambdas that Spark evaluates row by row.  Centres are small (k x d numbers)
and are embedded in the plan as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from centroidal.functions.numbers import is_finite


def coord_names(dim: int, prefix: str = "_x") -> list[str]:
    """Names of the scalar columns that hold a vector's coordinates."""
    return [f"{prefix}{i}" for i in range(dim)]


def coords(features: Column, dim: int, prefix: str = "_x") -> list[Column]:
    """One double column per dimension of an array column."""
    return [F.get(features, i).cast("double").alias(n) for i, n in enumerate(coord_names(dim, prefix))]


def is_valid_vector(features: Column, dim: int) -> Column:
    """True for an array of exactly ``dim`` elements, all non-null and finite."""
    # ``get`` is null out of range: the optimizer may test an element before
    # the size, and a short array must then fail the check, not the query.
    ok = F.size(features) == F.lit(dim)
    for i in range(dim):
        ok = ok & is_finite(F.get(features, i))
    return F.coalesce(ok, F.lit(False))


def invalid_reason(features: Column, dim: int) -> Column:
    """Why a vector cannot be clustered, or null when it can.

    ``wrong_length`` when it does not hold ``dim`` elements, else
    ``null_element`` when an element is null, else ``non_finite``.
    """
    any_null = F.exists(features, lambda x: x.isNull())
    all_finite = F.forall(features, lambda x: is_finite(x))
    return (
        F.when(features.isNull() | (F.size(features) != F.lit(dim)), F.lit("wrong_length"))
        .when(any_null, F.lit("null_element"))
        .when(~all_finite, F.lit("non_finite"))
    )


def squared_distance(xs: Sequence[Column], center: Sequence[float]) -> Column:
    """Squared Euclidean distance to a fixed centre, dimensions added in order."""
    total = None
    for x, c in zip(xs, center, strict=True):
        diff = x - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    return total


def squared_distance_cols(xs: Sequence[Column], ys: Sequence[Column]) -> Column:
    """Squared Euclidean distance between two vectors held in scalar columns."""
    total = None
    for x, y in zip(xs, ys, strict=True):
        diff = x - y
        term = diff * diff
        total = term if total is None else total + term
    return total


def nearest(xs: Sequence[Column], centers: Sequence[Sequence[float]]) -> Column:
    """Struct ``(d, c)``: smallest squared distance and the id of that centre.

    ``least`` over ``(distance, id)`` structs orders by distance and then by
    id, so an exact tie goes to the lowest id.
    """
    candidates = [
        F.struct(squared_distance(xs, c).alias("d"), F.lit(j).alias("c"))
        for j, c in enumerate(centers)
    ]
    if len(candidates) == 1:
        return candidates[0]
    return F.least(*candidates)


def ranked_distances(xs: Sequence[Column], centers: Sequence[Sequence[float]]) -> Column:
    """Array of ``(d, c)`` structs for every centre, nearest first, ties by id."""
    return F.sort_array(
        F.array(
            *[
                F.struct(squared_distance(xs, c).alias("d"), F.lit(j).alias("c"))
                for j, c in enumerate(centers)
            ]
        )
    )


def sql_double(x: float) -> str:
    """A Spark SQL double literal that round-trips ``x`` exactly."""
    return "(" + repr(float(x)).replace("e", "E") + "D)"


def distance_sql(xs: Sequence[str], center: Sequence[str]) -> str:
    """SQL for the squared distance between two vectors given as SQL terms."""
    terms = [f"(({x} - {c}) * ({x} - {c}))" for x, c in zip(xs, center, strict=True)]
    out = terms[0]
    for t in terms[1:]:
        out = f"({out} + {t})"
    return out


def nearest_sql(xs: Sequence[str], centers: Sequence[Sequence[str]]) -> tuple[list[str], str, str]:
    """SQL for labelling a point with its nearest centre, ties to the lowest id.

    Returns ``(distances, dmin, cid)``: one squared-distance expression per
    centre, the smallest of them (``least`` over plain doubles), and the id of
    the first centre at that distance (a ``CASE`` over the distances).  Run the
    distances in one projection and the other two over its output: every
    distance is then computed once, and nothing but double arithmetic and
    comparisons reaches the generated code.  Each expression is one string,
    so building it costs one call into the JVM however many centres there are.
    """
    distances = [distance_sql(xs, c) for c in centers]
    names = [f"_lbl_d{j}" for j in range(len(centers))]
    return distances, _least(names), _first_at(names)


def _least(names: Sequence[str]) -> str:
    return names[0] if len(names) == 1 else "least(" + ", ".join(names) + ")"


def _first_at(names: Sequence[str], dmin: str = "_lbl_dmin") -> str:
    if len(names) == 1:
        return "0"
    return "CASE " + " ".join(f"WHEN {n} = {dmin} THEN {j}" for j, n in enumerate(names)) + " END"


def label_columns(df, xs: Sequence[str], centers: Sequence[Sequence[float]], keep: Sequence[str]):
    """``df`` reduced to ``keep`` plus ``_lbl_dmin`` and ``_lbl_cid`` under fixed centres.

    Centres are double literals; use for one-off labelling, where the plan
    is built once.
    """
    lit = [[sql_double(v) for v in c] for c in centers]
    distances, dmin, cid = nearest_sql(xs, lit)
    names = [f"_lbl_d{j}" for j in range(len(centers))]
    with_d = df.select(*keep, *[F.expr(d).alias(n) for d, n in zip(distances, names, strict=True)])
    return with_d.select(*keep, F.expr(dmin).alias("_lbl_dmin"), *names).select(
        *keep, "_lbl_dmin", F.expr(cid).cast("int").alias("_lbl_cid")
    )


def md5_rank(seed: str | int, key: Column) -> Column:
    """Reproducible pseudo-random rank: lower-case hex MD5 of ``seed:key``.

    It depends only on the seed and the key, never on partitioning or row
    order, so a sample drawn by ordering on it is the same on every run.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
