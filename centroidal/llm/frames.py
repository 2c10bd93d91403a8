"""Shared ways to run per-document code over DataFrames and to keep intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from centroidal.session import new_work_dir

#: Texts handed to a per-document function at once; bounds what Python holds beside the batch.
TEXTS_PER_CALL = 256

_TEXT = "__text"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage, so that later steps (and retries after a lost
    executor) start from files that every executor can read.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_text_results(
    docs: DataFrame,
    results: str,
    make: Callable[[], Callable[[Sequence[str]], list[Sequence]]],
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append columns that are computed from each row's whole text.

    ``results`` is the DDL of the new columns.  ``make`` runs once per task
    and returns a function from a list of texts (null: empty) to one list of
    values per new column.  Columns of ``docs`` are passed through (only
    those in ``keep`` if given); one that has the name of a new column is
    replaced by it.  No shuffle, one pass, any number of rows.
    """
    added = StructType.fromDDL(results)
    names = {f.name.lower() for f in added}
    passed = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    source = docs.select(F.coalesce(F.col(text), F.lit("")).alias(_TEXT), *[docs[c] for c in passed])
    schema = StructType(source.schema.fields[1:] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        new = to_arrow_schema(added)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_PER_CALL):
                part = batch.slice(start, TEXTS_PER_CALL)
                columns = compute(part.column(0).to_pylist())
                arrays = [pa.array(c, f.type) for c, f in zip(columns, new, strict=True)]
                yield pa.RecordBatch.from_arrays(part.columns[1:] + arrays, names=schema.names)

    return source.mapInArrow(run, schema)
