"""Where jobs keep the tables they publish.

Jobs write under a shared folder that every executor can reach: the
session's ``spark.checkpoint.dir``. A deployment sets it to shared storage
(HDFS, an object store); the library only reads it. Each run takes a fresh
folder inside it, so runs never clash.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Partition column of the fact table: the first day of the trade month.
TRADE_MONTH = "trade_month"
# Hashed keys take half the room that they take with Spark's default.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is configured."""
    found = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage before running jobs that write"
        )
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/quotemart/{job}-{uuid.uuid4().hex[:12]}"


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the written table.

    Reading the result back cuts the lineage: later steps start from the
    files, and a lost executor recomputes nothing upstream of them.
    """
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.parquet(path)


def with_trade_month(df: DataFrame) -> DataFrame:
    return df.withColumn(TRADE_MONTH, F.trunc("trade_date", "month"))


def lay_by_month(df: DataFrame) -> DataFrame:
    """Add the trade month and bring the rows of each month together.

    The rebalance hint lets adaptive execution split a large month and merge
    small ones, so files stay evenly sized whatever the spread of dates.
    """
    return with_trade_month(df).hint("rebalance", TRADE_MONTH)


def write_months(df: DataFrame, path: str, columns, dynamic: bool = False) -> None:
    """Write rows that have their trade month and lie together by it, partitioned by month."""
    writer = df.select(*columns, TRADE_MONTH).write.mode("overwrite").option("compression", COMPRESSION)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(TRADE_MONTH).parquet(path)


def write_partitioned_by_month(df: DataFrame, path: str, columns, dynamic: bool = False) -> None:
    """Write ``df`` partitioned by trade month.

    With ``dynamic`` only the months present in ``df`` are replaced; rows read
    with their month from such a table still lie together, and aren't shuffled again.
    """
    laid = dynamic and TRADE_MONTH in df.columns
    write_months(df if laid else lay_by_month(df.select(*columns)), path, columns, dynamic)


def read_partitioned(spark: SparkSession, path: str, columns) -> DataFrame:
    """A month-partitioned table without its partition column."""
    return spark.read.parquet(path).select(*columns)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable parquet table is at ``path``."""
    try:
        spark.read.parquet(path).schema
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise
    return True
