"""Reading the observation tables and the small tables that steer a run.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``.  The
readers return lazy DataFrames, so column pruning and filter pushdown reach
the Parquet scan.  Model tables (centre sets, cluster counts) are small by
nature; before one is fetched to the Spark driver its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.session import join_path

# Upper bound on centre coordinates fetched to the Spark driver from a model table.
MAX_MODEL_VALUES = 5_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``folder``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def center_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Saved centre sets ``set_id, cluster_id, center``; copied rows collapse to one."""
    return read_table(spark, folder, "center_sets").dropDuplicates(["set_id", "cluster_id"])


def collect_models(df: DataFrame, key_col: str = "set_id") -> dict[int, list[tuple[float, ...]]]:
    """Fetch small models ``key, cluster_id, center`` as ``{key: [centre, ...]}``.

    Cluster ids must run from 0 without gaps.  Raises when the table is larger
    than a model table can be.
    """
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("center")).alias("dim")).first()
    if stats["rows"] and stats["rows"] * (stats["dim"] or 0) > MAX_MODEL_VALUES:
        raise ValueError(f"model table holds {stats['rows']} centres; too large to steer a fit")
    models: dict[int, dict[int, tuple[float, ...]]] = {}
    for r in df.select(key_col, "cluster_id", "center").collect():
        models.setdefault(int(r[key_col]), {})[int(r["cluster_id"])] = tuple(float(v) for v in r["center"])
    out = {}
    for key, by_id in models.items():
        if sorted(by_id) != list(range(len(by_id))):
            raise ValueError(f"model {key}: cluster ids must run from 0 without gaps")
        out[key] = [by_id[i] for i in range(len(by_id))]
    return out


def center_set(spark: SparkSession, folder: str, set_id: int) -> list[tuple[float, ...]]:
    """The centres of one saved set, in cluster id order."""
    models = collect_models(center_sets(spark, folder).filter(F.col("set_id") == F.lit(set_id)))
    if set_id not in models:
        raise ValueError(f"no centre set {set_id}")
    return models[set_id]
