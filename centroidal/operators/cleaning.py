"""Cleaning delimited landing lines into three-field numeric records.

A line is split on ``,`` (no quoting, trailing empty fields dropped).  It is
kept when it has at least four fields and fields 1, 2 and 3 are Java double
literals; the record is those three fields joined by ``,`` exactly as they
stand.  Nothing is deduplicated, range-checked or reformatted.

All of it is one narrow projection and filter over the scan: no shuffle,
so cleaning scales with the number of input splits.  Only the first four
fields are cut out (``substring_index``, no regular expression), so a
multi-kilobyte note costs a scan to its fourth comma, not one string per
comma; the optimizer may evaluate the cut more than once per line, so it
is kept cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centroidal.functions.numbers import (
    field,
    head_fields,
    is_blank,
    is_finite,
    is_java_double,
    parse_double,
    split_fields,
)

DEFAULT_POSITIONS = (1, 2, 3)


def _fields(value: Column, positions: Sequence[int]) -> Column:
    """Fields up to the last chosen position, with the JVM's trailing-empty rule."""
    return split_fields(value, max(positions) + 2)


def _head(value: Column, positions: Sequence[int]) -> Column:
    """Fields up to the last chosen position, cut without regular expressions.

    A kept line's chosen fields are numbers, hence non-empty, so the
    trailing-empty rule never changes whether a line is kept or what its
    record is; the cheaper cut gives the same answer there.
    """
    return head_fields(value, max(positions) + 1)


def project_fields(
    lines: DataFrame,
    positions: Sequence[int] = DEFAULT_POSITIONS,
    value_col: str = "value",
    keep: Sequence[str] = ("file_path", "line_no"),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """The text of the chosen fields (null when the line is too short)."""
    names = names or [f"f{p}" for p in positions]
    fields = _fields(F.col(value_col), positions)
    return lines.select(*keep, *[field(fields, p).alias(n) for p, n in zip(positions, names, strict=True)])


def numeric_fields_condition(value: Column, positions: Sequence[int] = DEFAULT_POSITIONS) -> Column:
    """True when the line has enough fields and every chosen field is numeric."""
    return _numeric(_head(value, positions), positions)


def _numeric(fields: Column, positions: Sequence[int]) -> Column:
    ok = F.size(fields) >= F.lit(max(positions) + 1)
    for p in positions:
        ok = ok & is_java_double(field(fields, p))
    return F.coalesce(ok, F.lit(False))


def filter_numeric(
    lines: DataFrame, positions: Sequence[int] = DEFAULT_POSITIONS, value_col: str = "value"
) -> DataFrame:
    """Lines whose chosen fields are all numbers, unchanged."""
    return lines.filter(numeric_fields_condition(F.col(value_col), positions))


def clean_records(
    lines: DataFrame,
    positions: Sequence[int] = DEFAULT_POSITIONS,
    value_col: str = "value",
    keep: Sequence[str] = ("file_path", "line_no"),
    finite_only: bool = False,
) -> DataFrame:
    """Kept lines reduced to their chosen fields joined by ``,``.

    ``keep`` columns pass through; the record replaces ``value_col``.  With
    ``finite_only`` lines holding ``NaN`` or ``Infinity`` are dropped too.
    """
    kept = lines.withColumn("_fields", _head(F.col(value_col), positions)).filter(
        _numeric(F.col("_fields"), positions)
    )
    if finite_only:
        for p in positions:
            kept = kept.filter(is_finite(parse_double(field(F.col("_fields"), p))))
    record = F.concat_ws(",", *[field(F.col("_fields"), p) for p in positions])
    return kept.select(*keep, record.alias(value_col))


def drop_reason(value: Column, positions: Sequence[int] = DEFAULT_POSITIONS) -> Column:
    """Why cleaning drops a line, or null when it keeps it.

    ``blank`` for a line of nothing but padding, ``too_few_fields`` when it is
    shorter than the chosen positions require, otherwise ``not_numeric``
    (headers included).
    """
    return (
        F.when(is_blank(value), F.lit("blank"))
        .when(F.size(_fields(value, positions)) < F.lit(max(positions) + 1), F.lit("too_few_fields"))
        .when(~_numeric(_head(value, positions), positions), F.lit("not_numeric"))
    )


def quarantine_lines(
    lines: DataFrame,
    positions: Sequence[int] = DEFAULT_POSITIONS,
    value_col: str = "value",
    keep: Sequence[str] = ("file_path", "line_no"),
) -> DataFrame:
    """Every line cleaning drops, unchanged, with its reason."""
    return (
        lines.withColumn("reason", drop_reason(F.col(value_col), positions))
        .filter(F.col("reason").isNotNull())
        .select(*keep, value_col, "reason")
    )


def parse_records(
    lines: DataFrame,
    positions: Sequence[int] = DEFAULT_POSITIONS,
    value_col: str = "value",
    keep: Sequence[str] = ("file_path", "line_no"),
    id_position: int | None = 0,
    features_col: str = "features",
) -> DataFrame:
    """Kept lines as typed points: ``keep..., obs_id, features``.

    The chosen fields become an ``array<double>``; lines whose values are not
    all finite (``NaN``, ``Infinity``) are left out.  ``obs_id`` is the text of
    ``id_position`` (null when empty).
    """
    fields = F.col("_fields")
    values = [parse_double(field(fields, p)) for p in positions]
    finite = is_finite(values[0])
    for v in values[1:]:
        finite = finite & is_finite(v)
    # Filters stay above an explode.  Below, every use of a field would cut the line again,
    # and make it again where it is itself a cleaned record.
    out = (
        lines.withColumn("_fields", F.explode(F.array(_head(F.col(value_col), positions))))
        .filter(_numeric(fields, positions))
        .filter(finite)
        .withColumn(features_col, F.array(*values))
    )
    cols = [*keep]
    if id_position is not None:
        raw_id = field(fields, id_position)
        cols.append(F.when(raw_id == F.lit(""), F.lit(None)).otherwise(raw_id).alias("obs_id"))
    cols.append(features_col)
    return out.select(*cols)


def landing_file_profile(
    lines: DataFrame,
    positions: Sequence[int] = DEFAULT_POSITIONS,
    file_col: str = "file_path",
) -> DataFrame:
    """Per landing file: arrival, lines, kept, dropped and repeated rows.

    ``repeated`` is the line count minus the distinct ``(line_no, value)``
    pairs.  The distinct count is exact: the second aggregation is keyed by
    ``(file, line_no, value)``, so a bulk file's rows spread over many tasks
    instead of landing in one.
    """
    flagged = lines.select(
        file_col,
        "line_no",
        "arrived_at",
        "value",
        numeric_fields_condition(F.col("value"), positions).alias("_kept"),
    )
    per_pair = flagged.groupBy(file_col, "line_no", "value").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("arrived_at").alias("_arrived"),
        F.sum(F.col("_kept").cast("long")).alias("_kept"),
    )
    return per_pair.groupBy(file_col).agg(
        F.min("_arrived").alias("arrived_at"),
        F.sum("_copies").cast("long").alias("lines"),
        F.sum("_kept").cast("long").alias("kept"),
        (F.sum("_copies") - F.sum("_kept")).cast("long").alias("dropped"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("repeated"),
    )
