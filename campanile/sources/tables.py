"""Named Parquet tables under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing any table already at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table, cutting the lineage.

    Values of a partition column are read back from folder names, so they need the written
    type: a name such as ``0100`` would else come back as a number.
    """
    write_table(df, path, partition_by)
    reader = df.sparkSession.read
    return (reader.schema(df.schema) if partition_by else reader).parquet(path)
