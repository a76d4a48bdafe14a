"""Loading the chart tables from Parquet or CSV.

Tables are returned as lazy DataFrames with the schemas of
:mod:`chartwise.schemas`; nothing is read until a job runs, so Catalyst can
push filters and column selections into the scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chartwise import schemas

#: How much of a file, or of shuffled rows, one task gets.  A chart row takes about six bytes in Parquet and
#: not many more in a shuffle, so Spark's defaults of 128 and 64 MB would bring millions of rows into one task,
#: and all their groups into its memory.
TASK_BYTES = "16m"

#: The settings for these two sizes.
TASK_SETTINGS = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")


@dataclass(frozen=True)
class ChartTables:
    """The four tables the chart questions read."""

    charts: DataFrame
    regions: DataFrame
    artists: DataFrame
    song_artists: DataFrame


def work_in_small_tasks(spark: SparkSession) -> None:
    """Give each task of the session ``TASK_BYTES`` of a file or shuffle, where the session has no setting of its own.

    Shuffled partitions are merged up to that size, never cut: beyond it, they
    grow with the rows per ``spark.sql.shuffle.partitions``.
    """
    for setting in TASK_SETTINGS:
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, TASK_BYTES)


def rename_positional(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Name columns by position (``_c0``, ``_c1``, ...) and cast to ``schema``.

    Copies written from headerless CSV keep Spark's positional names; this
    gives them the real names.  Columns beyond the schema are dropped.
    """
    if len(df.columns) < len(schema.fields):
        raise ValueError(
            f"expected at least {len(schema.fields)} columns, found {len(df.columns)}"
        )
    kept = df.select(*df.columns[: len(schema.fields)]).toDF(*schema.fieldNames())
    return kept.select(
        *[
            kept[f.name] if kept.schema[f.name].dataType == f.dataType
            else kept[f.name].cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet`` (a file or a folder).

    Tables stored with positional names are renamed to the known schema; a
    table partitioned into folders keeps its own columns in their order.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    schema = schemas.TABLES.get(name)
    if schema is None:
        return df
    if df.columns and df.columns[0] == "_c0":
        return rename_positional(df, schema)
    if set(schema.fieldNames()) <= set(df.columns) and len(df.columns) > len(schema.fields):
        # A partitioned layout (for example chart=/year= folders) adds derived
        # partition columns; keep the table's own columns.  Filters on a
        # partition column such as ``chart`` still skip folders.
        return df.select(*schema.fieldNames())
    return df


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, escape: str = '"') -> DataFrame:
    """Read a headerless CSV table with a fixed schema.

    ``escape`` is the character escaping a quote inside a quoted field: a
    quote (inner quotes doubled, the default) or a backslash.
    """
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("escape", escape)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def load_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet", escape: str = '"') -> ChartTables:
    """Load the four chart tables from ``data_dir``.

    ``fmt="parquet"`` reads ``<name>.parquet``; ``fmt="csv"`` reads
    ``<name>.csv`` folders or files written by :func:`chartwise.jobs.tables_to_csv`,
    in which ``escape`` (a quote or a backslash) stands before an inner quote.
    The session's tasks get small parts of files and shuffles from then on (:func:`work_in_small_tasks`).
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unknown format {fmt!r}")
    work_in_small_tasks(spark)

    def read(name: str) -> DataFrame:
        if fmt == "parquet":
            return read_table(spark, data_dir, name)
        return read_csv_table(
            spark, f"{data_dir.rstrip('/')}/{name}.csv", schemas.TABLES[name], escape
        )

    return ChartTables(
        charts=read("charts"),
        regions=read("regions"),
        artists=read("artists"),
        song_artists=read("chart_artist_mapping"),
    )


def read_chart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered CSV lines, one row per line, with file name and arrival."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/chart_lines.parquet")
