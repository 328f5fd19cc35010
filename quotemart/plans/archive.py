"""The landing table as one catalogue table per year.

Old landings are rarely read, and a table for each year can be moved, dropped
or granted on its own. Readers that want all years find the tables by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quotemart.operators.tables import exactly, matching_tables, union_by_pattern
from quotemart.sources.tables import RAW_COLUMNS

PREFIX = "landing_archive_"
RAW_SCHEMA = "symbol string, ingestion_date timestamp_ntz, api_response string"
_ANY_YEAR = exactly(PREFIX) + "%"


def write_landing_archives(spark: SparkSession, raw: DataFrame, folder: str) -> list[str]:
    """Write ``raw`` to one table per year of landing in the current database; returns their names.

    One pass over the rows writes all years under ``folder``, which the tables
    then point to. Tables of earlier runs are replaced: they leave the
    catalogue and their files stay. A table of that name which owns its files
    was not made here; it is left alone, and ValueError names it. Rows without
    a landing time go to a table of their own.
    """
    database = spark.catalog.currentDatabase()
    earlier = [name for _, name in matching_tables(spark, exactly(database), _ANY_YEAR)]
    foreign = [name for name in earlier if spark.catalog.getTable(f"{database}.{name}").tableType != "EXTERNAL"]
    if foreign:
        raise ValueError(f"not an archive of landings: {', '.join(foreign)}")

    year = F.coalesce(F.date_format("ingestion_date", "yyyy"), F.lit("undated"))
    rows = raw.select(*RAW_COLUMNS)
    rows.withColumn("archive", F.concat(F.lit(PREFIX), year)).write.partitionBy("archive").parquet(folder)
    stored = StructType([*rows.schema.fields, StructField("archive", StringType())])
    written = [r.archive for r in spark.read.schema(stored).parquet(folder).select("archive").distinct().collect()]
    for name in earlier:
        spark.sql(f"DROP TABLE `{database}`.`{name}`")
    for name in written:
        spark.catalog.createTable(f"`{database}`.`{name}`", path=f"{folder}/archive={name}", source="parquet", schema=rows.schema)
    return sorted(written)


def read_landing_archives(spark: SparkSession) -> DataFrame:
    """All archives of the current database as one table; ``source_relation`` names each row's archive."""
    database = exactly(spark.catalog.currentDatabase())
    if not matching_tables(spark, database, _ANY_YEAR):
        return spark.createDataFrame([], f"source_relation string, {RAW_SCHEMA}")
    return union_by_pattern(spark, database, _ANY_YEAR, with_schema=False, source_column_name="source_relation")


# Reference SQL (DuckDB) of all archives read as one table.
LANDING_ARCHIVE_SQL = f"""
SELECT '{PREFIX}' || coalesce(strftime(ingestion_date, '%Y'), 'undated') AS source_relation, symbol, ingestion_date, api_response
FROM daily_prices_raw"""
