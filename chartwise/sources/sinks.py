"""Writers for answers and tables.

Small answers are checkpointed once (so saving and returning them does not
run the query twice) and written as a single CSV part file.  Large outputs
are written in parallel as Parquet, never funnelled through one task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwise.session import ensure_checkpoint_dir, fresh_path

# CSV dialect for answers: quotes doubled inside quoted fields, no trimming of
# leading or trailing spaces (titles keep their padding), NULL as an empty
# field and the empty string as "".
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


#: How many partitions of a table one task writes side by side.
OPEN_FILES = 32
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def materialize(df: DataFrame) -> DataFrame:
    """Run ``df`` once and keep its rows in the shared checkpoint folder.

    A reliable checkpoint survives the loss of executors and cuts the lineage,
    so later actions (saving, counting, returning) reuse the rows.  Row order
    and partitioning are kept.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared one and read it back.

    For results that many rounds build on: Spark plans each round by the size of the
    files, while a checkpoint keeps the estimate of its query, which grows with every join.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite", escape: str = '"') -> None:
    """Write ``df`` as CSV in parallel, with ``escape`` before quotes inside quoted fields."""
    (
        df.write.mode(mode)
        .options(**CSV_WRITE_OPTIONS | {"escape": escape})
        .option("header", header)
        .csv(path)
    )


def write_single_csv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite") -> None:
    """Write a small, possibly sorted answer as one CSV part file.

    ``coalesce(1)`` merges partitions in order without a shuffle, so a sorted
    answer stays sorted.  Only for answers whose size is bounded by their
    groups, never for fact-sized tables.
    """
    write_csv(df.coalesce(1), path, header=header, mode=mode)


def save_answer(df: DataFrame, path: str, header: bool = False) -> DataFrame:
    """Compute ``df`` once, save it as one CSV file at ``path`` (replacing an
    earlier run) and return the saved rows as a DataFrame."""
    kept = materialize(df)
    write_single_csv(kept, path, header=header)
    return kept


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write Parquet in parallel; ``mode="errorifexists"`` refuses an existing path.

    Partitioned overwrites are static: the whole folder is replaced, so stale
    partitions of an earlier run never survive.  A task keeps the files of up to
    ``OPEN_FILES`` partitions open, and sorts its rows by partition only beyond that.
    """
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if not partition_by:
        writer.parquet(path)
        return
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES_SETTING)
    conf.set(OPEN_FILES_SETTING, max(int(before), OPEN_FILES))
    try:
        writer.partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(OPEN_FILES_SETTING, before)


def save_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the saved table read back."""
    write_parquet(df, path, mode=mode, partition_by=partition_by)
    spark: SparkSession = df.sparkSession
    return spark.read.parquet(path)


def read_if_there(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Read a Parquet table, or no rows if nothing was written to ``path`` yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Append the partitions of ``df`` to the table at ``path``, replacing any
    partition with the same values (dynamic partition overwrite).

    Other partitions are left as they are, so writing the same batch twice
    leaves one copy.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_text_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one string column as plain text lines in a single file.

    Fails if ``path`` exists.  The text is written as is, with no quoting.
    """
    df.select(F.col(column).alias("value")).coalesce(1).write.mode("errorifexists").text(path)
