"""The observations table: one typed row per observation id, kept current from landing files.

Every update writes one part: the latest delivery of each id among the files
that no earlier part has seen, merged with the parts before it that are not
much larger.  So an update costs about as much as what arrived, an id is
rewritten a logarithmic number of times, and reading merges few parts.  Parts
are named by the updates they cover (``part-00003-00005``); one that another
covers is no longer read, and the storage may expire it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions.numbers import field, head_fields, is_finite, parse_double
from centroidal.operators.cleaning import DEFAULT_POSITIONS, drop_reason
from centroidal.plans.common import load_lines
from centroidal.plans.landing import FIELDS_SQL
from centroidal.session import join_path, list_dir, new_work_dir
from centroidal.sources.sinks import write_table, write_whole

COLUMNS = ["obs_id", "source_code", "features", "observed_at", "ingested_at"]
#: Later deliveries win: by arrival, then file name, then line.
_DELIVERY = ["ingested_at", "file_path", "line_no"]
#: An earlier part is merged into a new one that has at least this share of its rows.
MERGE_SHARE = 0.5

_UTC_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def unusable_reason(value: Column) -> Column:
    """Why a landing line gives no observation, or null: the reasons of cleaning, ``not_finite`` or ``no_id``."""
    fields = head_fields(value, max(DEFAULT_POSITIONS) + 1)
    finite = [is_finite(parse_double(field(fields, p))) for p in DEFAULT_POSITIONS]
    return F.coalesce(
        drop_reason(value),
        F.when(~reduce(Column.__and__, finite), "not_finite"),
        F.when(field(fields, 0) == "", "no_id"),
    )


def latest_observations(lines: DataFrame) -> DataFrame:
    """The latest usable delivery of every observation id: ``COLUMNS``, ``file_path`` and ``line_no``."""
    fields = F.col("fields")
    time = field(fields, 5)
    usable = lines.where(unusable_reason(F.col("value")).isNull()).select(
        "file_path", "line_no", F.col("arrived_at").alias("ingested_at"), head_fields(F.col("value"), 6).alias("fields")
    )
    typed = usable.select(
        field(fields, 0).alias("obs_id"),
        F.nullif(field(fields, 4), F.lit("")).alias("source_code"),
        F.array(*[parse_double(field(fields, p)) for p in DEFAULT_POSITIONS]).alias("features"),
        F.when(time.rlike(_UTC_TIME), time.try_cast("timestamp")).alias("observed_at"),
        *_DELIVERY,
    )
    return _latest(typed)


def _latest(observations: DataFrame) -> DataFrame:
    rest = ["source_code", "features", "observed_at"]
    best = observations.groupBy("obs_id").agg(F.max(F.struct(*_DELIVERY, *rest)).alias("best"))
    return best.select("obs_id", *[F.col(f"best.{c}").alias(c) for c in rest + _DELIVERY])


def _current_parts(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """First and last update of every part in use, in order."""
    named = [n.split("-")[1:] for n in list_dir(spark, path) if n.startswith("part-") and "." not in n]
    current: list[tuple[int, int]] = []
    for first, last in sorted((int(a), -int(b)) for a, b in named):
        if not current or first > current[-1][1]:
            current.append((first, -last))
    return current


def _read(spark: SparkSession, path: str, kind: str, parts: list[tuple[int, int]]) -> DataFrame:
    return spark.read.parquet(*[join_path(path, f"part-{a:05d}-{b:05d}", kind) for a, b in parts])


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """The current observations table: one row per id, with ``COLUMNS``."""
    parts = _current_parts(spark, path)
    table = _read(spark, path, "observations", parts)
    return (table if len(parts) == 1 else _latest(table)).select(*COLUMNS)


def update_observations(lines: DataFrame, path: str) -> str:
    """Bring the table under ``path`` up to date with the landing files in ``lines``.

    Files that an earlier update has read are skipped, so ``lines`` may be the
    whole landing table.  In whichever order and portions files arrive, the
    table is that of one run over all of them.  The new part appears when it
    is complete; a run that was cut off can be repeated.  It also holds the
    lines that gave no observation, with the reason (``set_aside``), and the
    files read (``files``).
    """
    spark = lines.sparkSession
    parts = _current_parts(spark, path)
    number = parts[-1][1] + 1 if parts else 1
    if parts:
        lines = lines.join(_read(spark, path, "files", parts), "file_path", "left_anti")
    fresh = join_path(new_work_dir(spark, "new-observations"), "latest")
    write_table(latest_observations(lines), fresh)
    table = spark.read.parquet(fresh)

    first, rows = number, table.count()
    merged = []
    while parts and (size := _read(spark, path, "observations", parts[-1:]).count()) * MERGE_SHARE <= rows:
        merged.append(parts.pop())
        first, rows = merged[-1][0], rows + size

    def write(attempt: str) -> None:
        files, aside = lines.select("file_path").distinct(), lines.withColumn("reason", unusable_reason(F.col("value")))
        aside = aside.where("reason IS NOT NULL").select("file_path", "line_no", "value", "reason")
        observations = table
        if merged:
            files = files.union(_read(spark, path, "files", merged))
            aside = aside.union(_read(spark, path, "set_aside", merged))
            observations = _latest(table.unionByName(_read(spark, path, "observations", merged)))
        write_table(observations, join_path(attempt, "observations"))
        write_table(aside, join_path(attempt, "set_aside"))
        write_table(files, join_path(attempt, "files"))

    return write_whole(spark, join_path(path, f"part-{first:05d}-{number:05d}"), write)


def build_observations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The observations table built from all landing lines, written and read back."""
    out = new_work_dir(spark, "observations")
    update_observations(load_lines(spark, folder), out)
    return read_observations(spark, out)


# The same table in plain SQL (DuckDB dialect, 1-based lists), for decimal number texts.
OBSERVATIONS_SQL = FIELDS_SQL + r""",
usable AS (
    SELECT *, [CAST(trim(f[2]) AS DOUBLE), CAST(trim(f[3]) AS DOUBLE), CAST(trim(f[4]) AS DOUBLE)] AS features
    FROM checked WHERE coalesce(kept, false) AND f[1] <> ''
)
SELECT f[1] AS obs_id, nullif(f[5], '') AS source_code, features,
       CASE WHEN regexp_full_match(f[6], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') THEN try_cast(f[6] AS TIMESTAMPTZ) END AS observed_at,
       arrived_at AS ingested_at
FROM usable WHERE isfinite(features[1]) AND isfinite(features[2]) AND isfinite(features[3])
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at DESC, file_path DESC, line_no DESC) = 1"""
