"""Loading a batch of data to validate: from a file, a frame, a table or a query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_batch(spark: SparkSession, *, path: str | None = None, fmt: str = "parquet",
               df: DataFrame | None = None, table: str | None = None,
               query: str | None = None, **options: str) -> DataFrame:
    """Return the rows of one batch; exactly one of path, df, table or query is given."""
    given = [x is not None for x in (path, df, table, query)]
    if sum(given) != 1:
        raise ValueError("give exactly one of path, df, table or query")
    if df is not None:
        return df
    if table is not None:
        return spark.table(table)
    if query is not None:
        return spark.sql(query)
    return spark.read.format(fmt).options(**options).load(path)
