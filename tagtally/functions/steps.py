"""Steps that are computed once and read several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tagtally.session import new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back, so that later steps don't repeat it."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
