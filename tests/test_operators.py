"""Table operators, checks and column functions on small rows built here."""

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from quotemart.functions.arith import haversine_distance, percent_half_up, safe_add, safe_divide
from quotemart.functions.calendar import calendar_attributes, period_end_flags
from quotemart.functions.keys import surrogate_key
from quotemart.functions.urls import url_host, url_parameter, url_path
from quotemart.operators import quality as q
from quotemart.operators.reshape import nullcheck_table, pivot, star, unpivot
from quotemart.operators.tables import column_values, date_spine, deduplicate, generate_series, union_relations
from quotemart.operators.windows import chunk_window, drop_copies, split_ordered_partitions


def test_surrogate_key_marks_nulls_and_joins_with_dash(spark):
    df = spark.createDataFrame([("a", "b"), (None, "b")], "x string, y string")
    got = [r.k for r in df.select(surrogate_key("x", "y").alias("k")).collect()]
    import hashlib

    assert got[0] == hashlib.md5(b"a-b").hexdigest()
    assert got[1] == hashlib.md5(b"_dbt_utils_surrogate_key_null_-b").hexdigest()


def test_calendar_iso_week_and_period_ends(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2024, 3, 31),)], "d date")
    rows = df.select(*calendar_attributes("d"), *period_end_flags("d")).collect()
    assert rows[0].week_of_year == 1 and rows[0].year == 2024 and rows[0].day_of_week == 1
    assert rows[0].day_name == "Mon" and rows[0].month_name == "Dec" and rows[0].is_weekday
    assert rows[1].is_month_end and rows[1].is_quarter_end and not rows[1].is_year_end
    assert rows[1].day_of_week == 0 and not rows[1].is_weekday


def test_percent_half_up_is_exact_on_ties(spark):
    # 100 * 1 / 8 = 12.5 exactly; 100 * 0.00005 / 1 = 0.005 -> 0.0050; -1/3 -> -33.3333
    df = spark.createDataFrame(
        [(Decimal("1"), Decimal("8")), (Decimal("0.0001"), Decimal("3")), (Decimal("-1"), Decimal("3")),
         (Decimal("1"), Decimal("0")), (None, Decimal("1")), (Decimal("0.00005"), Decimal("1000"))],
        "n decimal(18,5), d decimal(18,4)",
    )
    got = [r.p for r in df.select(percent_half_up(F.col("n"), F.col("d")).alias("p")).collect()]
    assert got[:5] == [Decimal("12.5000"), Decimal("0.0033"), Decimal("-33.3333"), None, None]


def test_safe_functions_and_distance(spark):
    df = spark.createDataFrame([(1, None, 0)], "a int, b int, c int")
    r = df.select(safe_add("a", "b").alias("s"), safe_divide("a", "c").alias("d")).first()
    assert r.s == 1 and r.d is None
    pts = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    r = pts.select(haversine_distance("a", "b", "c", "d").alias("mi"), haversine_distance("a", "b", "c", "d", "km").alias("km")).first()
    assert round(r.mi) == 267 and round(r.km) == 430


def test_url_parts(spark):
    # made-up request URLs for the test
    urls = [
        ("https://www.quotefeed.test/query?function=X&symbol=AB1&apikey=KEY#retry",),
        ("proxy.quotefeed.test:8080/api/query?symbol=CD2&outputsize=full&apikey=",),
        ("http://host.test?x=1",),
        ("android-app://host.test/path",),
        ("plainhost",),
    ]
    df = spark.createDataFrame(urls, "u string")
    rows = df.select(
        url_host("u").alias("h"), url_path("u").alias("p"),
        url_parameter("u", "symbol").alias("s"), url_parameter("u", "apikey").alias("k"),
    ).collect()
    assert [r.h for r in rows] == ["www.quotefeed.test", "proxy.quotefeed.test:8080", "host.test", "host.test", "plainhost"]
    # The path rule strips only http and https schemes, so an app link keeps its host.
    assert [r.p for r in rows] == ["query", "api/query", "", "/host.test/path", "plainhost"]
    assert rows[0].s == "AB1" and rows[0].k == "KEY#retry" and rows[1].k is None


def test_long_date_spine_has_each_second_once(spark):
    b = spark.sql("SELECT TIMESTAMP_NTZ '2024-01-01 00:00:00' AS start, TIMESTAMP_NTZ '2024-01-03 00:00:01' AS `end`")
    got = date_spine(b, "second").selectExpr("count(*)", "count(DISTINCT date_second)", "CAST(max(date_second) AS string)").first()
    assert tuple(got) == (172801, 172801, "2024-01-03 00:00:00")


def test_date_spine_excludes_end_and_generate_series(spark):
    b = spark.createDataFrame([(dt.date(2024, 1, 30), dt.date(2024, 4, 2))], "start date, `end` date")
    assert date_spine(b, "day").count() == 63
    months = [r[0] for r in date_spine(b, "month").collect()]
    assert months == [dt.date(2024, 1, 30), dt.date(2024, 2, 29), dt.date(2024, 3, 30)]
    assert [r[0] for r in generate_series(spark, 3).collect()] == [1, 2, 3]


def test_grades_follow_severity_and_thresholds(spark):
    counts = spark.createDataFrame([("a", 0), ("b", 3), ("c", 3), ("d", 3), ("e", 30)], "check_name string, failures long")
    limits = {"c": "failures > 10", "d": "failures > 10", "e": "failures > 10"}
    graded = q.grade([counts], {"b": "warn"}, warn_if={"d": "failures > 5"}, error_if=limits)
    assert {r.check_name: r.status for r in graded.collect()} == {"a": "pass", "b": "warn", "c": "warn", "d": "pass", "e": "error"}


def test_reshape_operators(spark):
    df = spark.createDataFrame([("a", "", 1, True), ("b", "x", None, False)], "id string, s string, n int, flag boolean")
    assert nullcheck_table(df).first().s is None
    assert star(df, except_=("ID",), prefix="p_").columns == ["p_s", "p_n", "p_flag"]
    long = unpivot(df, exclude=("id",), remove=("s",)).collect()
    assert ("a", "flag", "true") in [tuple(r) for r in long] and ("b", "n", None) in [tuple(r) for r in long]
    wide = pivot(df, "id", "s", ["x", "Y z"], extra=[F.count(F.lit(1)).alias("total")]).orderBy("id").collect()
    assert wide[0].x == 0 and wide[1].x == 1 and wide[0].y_z == 0 and wide[1].total == 1


def test_union_relations_aligns_columns(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([("y", 2)], "b string, k long")
    u = union_relations({"a": a, "b": b}, source_column_name="src")
    assert u.columns == ["src", "k", "a", "b"]
    assert dict(u.dtypes)["k"] == "int"
    assert sorted(map(tuple, u.collect()), key=str) == sorted([("a", 1, "x", None), ("b", 2, None, "y")], key=str)


def test_deduplicate_and_column_values(spark):
    df = spark.createDataFrame([(1, 5), (1, 7), (None, 1), (None, 2), (2, 1)], "k int, v int")
    got = deduplicate(df, "k", F.col("v").desc()).collect()
    assert sorted((r.k, r.v) for r in got if r.k is not None) == [(1, 7), (2, 1)]
    assert [r.v for r in got if r.k is None] == [2]
    top = column_values(df, "k", max_records=2).collect()
    assert [tuple(r) for r in top] == [(1, 2), (None, 2)]


def test_split_windows_equal_plain_windows(spark):
    # one hot partition with many rows per day, and a NULL partition key
    rows = [("hot", dt.date(2024, 1, 1) + dt.timedelta(days=d), f"s{i}", float((d * 7 + i * 3) % 11))
            for d in range(20) for i in range(6)]
    rows += [(None, dt.date(2024, 1, 1) + dt.timedelta(days=d), None, float(d)) for d in range(9)]
    df = spark.createDataFrame(rows, "p string, d date, s string, r double")
    plain = df.withColumn(
        "sd", F.stddev_samp("r").over(Window.partitionBy("p").orderBy("d", F.col("s").asc_nulls_first()).rowsBetween(-5, 0))
    )
    split = split_ordered_partitions(df, ["p"], "d", [F.col("s").asc_nulls_first()], lookback=5, chunk_rows=13)
    chunked = drop_copies(split.withColumn("sd", F.stddev_samp("r").over(chunk_window(["p"]).rowsBetween(-5, 0))))
    a = sorted((r.p or "", r.d, r.s or "", None if r.sd is None else round(r.sd, 9)) for r in plain.collect())
    b = sorted((r.p or "", r.d, r.s or "", None if r.sd is None else round(r.sd, 9)) for r in chunked.collect())
    assert a == b


def test_generic_checks(spark):
    ranges = spark.createDataFrame(
        [(1, "t", 1, 5), (2, "t", 5, 9), (3, "t", 8, 12), (4, "t", 20, 20), (5, "t", None, 3), (6, "t", 30, 31)],
        "id int, g string, lo int, hi int",
    )
    bad = sorted(r.id for r in q.check_exclusive_ranges(ranges, "lo", "hi", "g").collect())
    assert bad == [2, 4, 5]
    seq = spark.createDataFrame([(1, 1), (2, 2), (3, 2), (4, 4)], "id int, n int")
    assert sorted(r.n for r in q.check_sequential_values(seq, "n").collect()) == [2, 4]
    a = spark.createDataFrame([("x",), ("x",), (None,)], "k string")
    b = spark.createDataFrame([("x",), ("y",), (None,)], "k string")
    eq = {(r.k, r.count_a, r.count_b, r.diff_count) for r in q.check_equal_rowcount(a, b, "k").collect()}
    assert eq == {("x", 2, 1, 1), ("y", None, 1, None), (None, 1, None, None), (None, None, 1, None)}
    assert q.check_fewer_rows_than(a, b).first().row_count_delta == 1
    assert {tuple(r) for r in q.check_cardinality_equality(a, "k", b, "k").collect()} == {("x", 2), ("x", 1), ("y", 1)}
    diff = q.check_equality(a, b)
    assert {(r.which_diff, r.k) for r in diff.collect()} == {("b_minus_a", "y")}
    recency = spark.createDataFrame([("a", dt.datetime(2026, 12, 1)), ("b", dt.datetime(2027, 1, 5))], "s string, t timestamp_ntz")
    assert [r.s for r in q.check_recency(recency, "t", "day", 30, as_of="2027-01-08 00:00:00", group_by="s").collect()] == ["a"]
    strings = spark.createDataFrame([(" ",), ("\t",), (None,), ("a",)], "v string")
    assert q.check_not_empty_string(strings, "v").count() == 1
    report = q.grade([q.check_summary("c1", a.where("k IS NULL")), q.check_summary("c2", a.where("k = 'z'"))], {"c1": "warn"})
    assert {(r.check_name, r.failures, r.status) for r in report.collect()} == {("c1", 1, "warn"), ("c2", 0, "pass")}


def test_haversine_stand_in_is_finite(spark):
    from quotemart.plans.monitoring import haversine_distance as distances, stand_in_points

    log = spark.createDataFrame([(1,), (1,), (181,)], "request_id long")
    rows = distances(stand_in_points(log)).collect()
    assert len(rows) == 2 and all(math.isfinite(r.distance_mi) for r in rows)


def test_strict_row_counts_match_null_groups(spark):
    a = spark.createDataFrame([("x",), (None,)], "k string")
    b = spark.createDataFrame([("x",), ("y",), (None,)], "k string")
    got = {(r.k, r.count_a, r.count_b, r.diff_count) for r in q.check_equal_rowcount(a, b, "k", strict=True).collect()}
    assert got == {("x", 1, 1, 0), ("y", 0, 1, 1), (None, 1, 1, 0)}
