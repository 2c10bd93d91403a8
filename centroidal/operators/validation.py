"""Splitting observations into clusterable points and rows set aside.

A point can be clustered when its feature vector has the expected number of
elements and every element is a finite double.  Repeated rows are kept: a
row delivered twice counts twice, exactly as the clustering jobs count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.functions.vectors import invalid_reason, is_valid_vector

DEFAULT_DIM = 3


def valid_points(points: DataFrame, features_col: str = "features", dim: int = DEFAULT_DIM) -> DataFrame:
    """Rows whose vector has ``dim`` finite elements; all columns kept."""
    return points.filter(is_valid_vector(F.col(features_col), dim))


def invalid_points(
    points: DataFrame,
    features_col: str = "features",
    dim: int = DEFAULT_DIM,
    id_col: str = "point_id",
) -> DataFrame:
    """Rows that cannot be clustered, with the reason.

    Columns: ``id_col`` and ``reason`` (``wrong_length``, ``null_element`` or
    ``non_finite``).  Valid rows are absent; repeated rows appear as often as
    they occur.
    """
    features = F.col(features_col)
    return (
        points.filter(~is_valid_vector(features, dim))
        .select(F.col(id_col), invalid_reason(features, dim).alias("reason"))
    )
