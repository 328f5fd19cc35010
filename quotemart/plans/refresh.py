"""Building and maintaining the published tables.

``full_refresh`` rebuilds everything from the raw landing table.
``FactStore`` keeps the fact as parquet partitioned by trade month and
merges new bars into it by ``price_id``; ``incremental_refresh`` is the daily
job: land the new batch, upsert the fact, rebuild what depends on it and
grade the result.

Parquet has no MERGE, so an upsert rewrites only the months it touches: the
merged months are first written to a staging folder and then swapped in with
a dynamic partition overwrite. A swap is noted before it starts and when it is
done. If a run stops in between, months may be missing from the store; the
next run first repeats that swap from the staged copy, so nothing is lost.
The greatest ``loaded_at`` stored is noted only after the swap. A run that
stops before that merges the same batch again, which gives the same months.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemart.plans import analytics, checks, landing, staging, star
from quotemart.sources import storage
from quotemart.sources.tables import RAW_COLUMNS

STAGING_VIEW = "stg_daily_prices"
# Tasks that share the rows of a month when it is merged.
_MONTH_PARTS = 8
# A bar, led by what its rows are dealt out by.
_BAR = (storage.TRADE_MONTH, "part", "symbol", "trade_date")


@dataclass
class Star:
    """The published tables of one build, each read back from its files."""

    stg: DataFrame
    dim_company: DataFrame
    dim_date: DataFrame
    fact: DataFrame


class FactStore:
    """The fact table at ``path``, partitioned by trade month, with its watermarks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.staging = f"{self.path}__staging"
        self.progress = f"{self.path}__progress"
        self.swaps = f"{self.path}__swaps"
        self.first_load = f"{self.path}__first_load"

    def read(self) -> DataFrame:
        """The stored fact; without rows before the first load."""
        if not storage.table_exists(self.spark, self.path):
            return self.spark.createDataFrame([], star.FACT_SCHEMA)
        return storage.read_partitioned(self.spark, self.path, star.FACT_COLUMNS)

    def watermark(self):
        """The greatest stored ``loaded_at`` of the last committed run; None before the first."""
        if not storage.table_exists(self.spark, self.progress):
            return None
        return self.spark.read.parquet(self.progress).agg(F.max("watermark")).first()[0]

    def _stage(self, fact_rows: DataFrame) -> DataFrame:
        return storage.overwrite_table(fact_rows.select(*star.BAR_COLUMNS), f"{self.staging}/batch")

    def upsert(self, fact_rows: DataFrame) -> int:
        """Merge fact rows loaded after the watermark; returns the rows merged.

        A missing or empty store takes every row (a full load). Otherwise rows
        with ``loaded_at`` strictly after the watermark replace stored rows with
        the same ``price_id`` and the rest are inserted; nothing is deleted.
        """
        self.finish_swap()
        mark = self.watermark()
        if mark is None:
            write_fact(fact_rows, self.path)
            batch = self.read()
        else:
            batch = self._stage(fact_rows.where(F.col("loaded_at") > F.lit(mark)))
        merged_rows = batch.count()
        if merged_rows == 0:
            return 0
        if mark is not None:
            newer = F.max("is_new").over(Window.partitionBy(*_BAR))
            self._swap_in(self._with_stored(batch).withColumn("newer", newer).where("is_new = newer"))
        batch.agg(F.max("loaded_at").alias("watermark")).write.mode("append").parquet(self.progress)
        return merged_rows

    def _with_stored(self, batch: DataFrame) -> DataFrame:
        """The batch (``is_new``) and the stored rows of its months; other months are not read.

        All rows of a bar meet in one task, and so do those of a part of a
        month. One shuffle therefore serves to merge and to write them.
        """
        months = [r[0] for r in storage.with_trade_month(batch).select(storage.TRADE_MONTH).distinct().collect()]
        stored = self.spark.read.parquet(self.path).where(F.col(storage.TRADE_MONTH).isin(months))
        rows = stored.select(*star.BAR_COLUMNS, F.lit(False).alias("is_new"))
        rows = storage.with_trade_month(rows.unionByName(batch.withColumn("is_new", F.lit(True))))
        part = F.pmod(F.xxhash64("symbol"), F.lit(_MONTH_PARTS))
        return rows.withColumn("part", part).repartition(storage.TRADE_MONTH, "part")

    def upsert_from_raw(self, raw: DataFrame, companies: DataFrame) -> int:
        """Upsert the fact rows of a raw landing table.

        Equal to staging all of ``raw`` and upserting the fact rows loaded
        after the watermark, but only raw rows landed after the watermark are
        staged: a bar's winning pull is its latest, so every bar whose
        ``loaded_at`` passes the watermark is decided by those rows alone. The
        filter on ``ingestion_date`` reaches the parquet scan, so a daily run
        reads the newest landings instead of the whole history.
        """
        mark = self.watermark()
        if mark is not None:
            raw = raw.where(F.col("ingestion_date") > F.lit(mark))
        return self.upsert(star.fact_daily_prices(staging.stg_daily_prices(raw), companies))

    def _swap_in(self, rows: DataFrame) -> None:
        """Write the merged rows of the touched months to staging, then replace
        those months of the store from the staged files."""
        storage.write_months(rows, f"{self.staging}/merged", star.BAR_COLUMNS)
        self._note(1)
        self.finish_swap()

    def _note(self, step: int) -> None:
        """Note that a swap begins (1) or is done (-1)."""
        self.spark.createDataFrame([(step,)], "step int").write.mode("append").parquet(self.swaps)

    def finish_swap(self) -> None:
        """Put the staged months in place if a swap was begun and not finished."""
        if not storage.table_exists(self.spark, self.swaps):
            return
        if self.spark.read.parquet(self.swaps).agg(F.sum("step")).first()[0] > 0:
            staged = self.spark.read.parquet(f"{self.staging}/merged")
            storage.write_partitioned_by_month(star.complete_fact(staged), self.path, star.FACT_COLUMNS, dynamic=True)
            self._note(-1)

    def is_loaded(self) -> bool:
        """Whether ``load_history`` has ended."""
        return storage.table_exists(self.spark, self.first_load)

    def load_history(self, fact_rows: DataFrame) -> None:
        """The first load of a store that ``merge_newest`` then keeps current.

        Months are moved into the store one by one, so a stopped load leaves a
        readable table without some of them. The end of the load is noted, and
        until then every start has to load again, which only adds what is missing.
        """
        self.merge_newest(fact_rows)
        self.spark.range(1).write.mode("overwrite").parquet(self.first_load)

    def merge_newest(self, fact_rows: DataFrame) -> None:
        """Merge rows so that each ``price_id`` keeps its newest bar.

        The newest bar has the latest ``loaded_at``, ties going to the greatest
        (close, open, high, low, volume) with NULL losing, exactly as staging
        picks among pulls. The merge is a max, so the result does not depend
        on the order or grouping of the batches, and merging a batch twice
        changes nothing.
        """
        self.finish_swap()
        batch = self._stage(fact_rows)
        if batch.isEmpty():
            return
        if not storage.table_exists(self.spark, self.path):
            write_fact(batch, self.path)
            return
        order = ["loaded_at", *staging.WINNER_ORDER[1:], "company_key"]
        newest = self._with_stored(batch).groupBy(*_BAR).agg(F.max(F.struct(*order)).alias("w"))
        self._swap_in(newest.select("symbol", "trade_date", storage.TRADE_MONTH, "w.*"))


def write_fact(fact_rows: DataFrame, path: str) -> None:
    """Write fact rows by trade month; columns that follow from others are worked out after the shuffle."""
    bars = storage.lay_by_month(fact_rows.select(*star.BAR_COLUMNS))
    storage.write_months(star.complete_fact(bars), path, star.FACT_COLUMNS)


def build_star(spark: SparkSession, raw: DataFrame, seed: DataFrame, out_dir: str) -> Star:
    """Staging, both dimensions and the fact, each written and read back.

    Staging is written once so the JSON is parsed once, then published as
    the view ``stg_daily_prices`` over its files.
    """
    stg = storage.overwrite_table(staging.stg_daily_prices(raw.select(*RAW_COLUMNS)), f"{out_dir}/stg_daily_prices")
    stg.createOrReplaceTempView(STAGING_VIEW)
    companies = storage.overwrite_table(star.dim_company(seed), f"{out_dir}/dim_company")
    dates = storage.overwrite_table(star.dim_date(stg), f"{out_dir}/dim_date")
    fact_path = f"{out_dir}/fact_daily_prices"
    write_fact(star.fact_daily_prices(stg, companies), fact_path)
    fact = storage.read_partitioned(spark, fact_path, star.FACT_COLUMNS)
    return Star(stg, companies, dates, fact)


def build_analytics(fact: DataFrame, companies: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """The three analytics tables over a published fact, each overwritten.

    Few companies of a long list may have bars. Those are written first, so
    that the fact needn't be shuffled to find their sectors.
    """
    traded = companies.join(fact.select("company_key").distinct(), "company_key", "left_semi")
    companies = storage.overwrite_table(traded, f"{out_dir}/traded_companies")
    return {
        "analytics_moving_averages": storage.overwrite_table(
            analytics.analytics_moving_averages(fact), f"{out_dir}/analytics_moving_averages"
        ),
        "analytics_volatility": storage.overwrite_table(
            analytics.analytics_volatility(fact, companies), f"{out_dir}/analytics_volatility"
        ),
        "analytics_sector_performance": storage.overwrite_table(
            analytics.analytics_sector_performance(fact, companies),
            f"{out_dir}/analytics_sector_performance",
        ),
    }


def full_refresh(spark: SparkSession, raw: DataFrame, seed: DataFrame, out_dir: str) -> DataFrame:
    """Rebuild staging, dimensions, fact and analytics; one (table_name, row_count) per table."""
    built = build_star(spark, raw, seed, out_dir)
    marts = build_analytics(built.fact, built.dim_company, out_dir)
    tables = {
        "stg_daily_prices": built.stg,
        "dim_company": built.dim_company,
        "dim_date": built.dim_date,
        "fact_daily_prices": built.fact,
        **marts,
    }
    counts = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def fact_incremental_upsert(
    spark: SparkSession, raw: DataFrame, seed: DataFrame, cutoff: str, out_dir: str
) -> DataFrame:
    """Two runs of the fact upsert: raw rows before ``cutoff``, then the whole table.

    Returns the stored fact after the second run, which equals a full build.
    """
    companies = star.dim_company(seed)
    store = FactStore(spark, f"{out_dir}/fact_daily_prices")
    early = raw.where(F.col("ingestion_date") < F.lit(cutoff).cast("timestamp_ntz"))
    store.upsert_from_raw(early, companies)
    store.upsert_from_raw(raw, companies)
    return store.read()


def incremental_refresh(
    spark: SparkSession,
    raw: DataFrame,
    responses: DataFrame,
    seed: DataFrame,
    out_dir: str,
    batch_id: str,
    fail_on_error: bool = True,
) -> DataFrame:
    """The daily refresh over a stored state built from ``raw``.

    Lands ``responses`` as batch ``batch_id`` (rejects written aside),
    restages old plus new raw rows and upserts the fact rows loaded after the
    stored maximum (staging only the rows that can produce them, see
    ``FactStore.upsert_from_raw``), rebuilds ``dim_date`` and the analytics tables over the
    new fact and writes the quality report. Returns the fact. Late files,
    fetched at or before the stored maximum, land in raw but not in the fact.
    """
    companies = storage.overwrite_table(star.dim_company(seed), f"{out_dir}/dim_company")
    store = FactStore(spark, f"{out_dir}/fact_daily_prices")
    if store.watermark() is None:
        store.upsert_from_raw(raw, companies)

    landing_table = f"{out_dir}/landed/daily_prices_raw"
    batch = landing.land_payloads(
        responses, landing_table, f"{out_dir}/landed/rejects", batch_id, fail_on_reject=False
    )
    landed = spark.read.parquet(landing_table).select(*RAW_COLUMNS)
    all_raw = raw.select(*RAW_COLUMNS).unionByName(landed)
    store.upsert_from_raw(all_raw, companies)
    fact = store.read()

    dates = storage.overwrite_table(
        star.dim_date_from_dates(fact.select(F.col("trade_date").alias("date_day")).distinct()),
        f"{out_dir}/dim_date",
    )
    build_analytics(fact, companies, out_dir)
    report = storage.overwrite_table(
        checks.quality_report(all_raw, companies, dates, fact), f"{out_dir}/quality_report"
    )
    if fail_on_error:
        checks.raise_on_error(report)
        batch.raise_if_rejected()
    return fact


def quality_report_job(
    spark: SparkSession, raw: DataFrame, seed: DataFrame, out_dir: str, fail_on_error: bool = True
) -> DataFrame:
    """Publish the star tables, then write and return the graded quality report."""
    built = build_star(spark, raw, seed, out_dir)
    report = storage.overwrite_table(
        checks.quality_report(raw, built.dim_company, built.dim_date, built.fact),
        f"{out_dir}/quality_report",
    )
    if fail_on_error:
        checks.raise_on_error(report)
    return report


def log_quality_job(
    spark: SparkSession, fetch_log: DataFrame, task_runs: DataFrame, seed: DataFrame, out_dir: str, fail_on_error: bool = True
) -> DataFrame:
    """Write and return the graded checks of the request log and the task runs; only then does an error fail the run."""
    report = storage.overwrite_table(checks.log_quality_report(fetch_log, task_runs, seed), f"{out_dir}/log_quality_report")
    if fail_on_error:
        checks.raise_on_error(report)
    return report
