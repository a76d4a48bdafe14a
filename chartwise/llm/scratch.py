"""Intermediate tables in the shared folder of the cluster.

A written table cuts lineage: what follows reads files that every executor
sees, so a lost executor costs only its unfinished tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartwise.session import fresh_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
