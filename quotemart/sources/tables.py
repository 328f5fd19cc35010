"""Reading the landed and reference tables.

Every table is a parquet dataset named after the table inside a base folder:
``<base>/<name>.parquet`` (a file or a folder of files). Only the columns a
job selects are read, and filters on them reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

RAW = "daily_prices_raw"
RESPONSES = "api_responses"
SEED = "seed_companies"
FETCH_LOG = "fetch_log"
TASK_RUNS = "task_runs"

RAW_COLUMNS = ("symbol", "ingestion_date", "api_response")

SEED_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("company_name", StringType()),
        StructField("sector", StringType()),
        StructField("sub_industry", StringType()),
        StructField("market_cap_category", StringType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table of the base folder as a lazy DataFrame."""
    return spark.read.parquet(table_path(base_dir, name))


def scan_raw(raw: DataFrame) -> DataFrame:
    """The landing table's three columns: symbol, ingestion_date, api_response."""
    return raw.select(*RAW_COLUMNS)


def load_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The company list from a headered CSV with a fixed schema; an empty field is NULL."""
    return spark.read.option("header", True).schema(SEED_SCHEMA).csv(path)


class Tables:
    """The project's input tables in one base folder, read lazily."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def raw(self) -> DataFrame:
        return scan_raw(self.read(RAW))

    @property
    def responses(self) -> DataFrame:
        return self.read(RESPONSES)

    @property
    def seed(self) -> DataFrame:
        return self.read(SEED)

    @property
    def fetch_log(self) -> DataFrame:
        return self.read(FETCH_LOG)

    @property
    def task_runs(self) -> DataFrame:
        return self.read(TASK_RUNS)
