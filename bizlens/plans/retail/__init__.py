"""Weekly retail sales: cleaning, shares, transaction sizes and before/after comparisons.

``weekly_sales`` reports one row per week, region, platform, segment and
customer type.  Cleaning parses the ``d/m/yy`` week date, adds Sunday-based
week numbers, month and year, decodes the segment code into age band and
demographic, and adds sales per transaction.  Every later job starts from
these clean rows; all of them are single-pass aggregates over the clean
rows, and shares are computed on the already aggregated rows.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import (parse_day_month_short_year, pct, ratio, round_half_up_ratio,
                               sunday_week)
from bizlens.operators import top_with_ties, with_share
from bizlens.sources import materialize, read_table
from bizlens.sources.sinks import pin

log = logging.getLogger(__name__)

BASELINE = dt.date(2024, 6, 17)
SPANS = (4, 12)
# Age band by the last character of a segment code.
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
# Demographic by the first character of a segment code.
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
UNKNOWN = "unknown"
IMPACT_DIMENSIONS = ("region", "platform", "age_band", "demographic", "customer_type")

CLEAN_COLUMNS = ["week_date", "week_number", "month_number", "calendar_year", "region",
                 "platform", "segment", "age_band", "demographic", "customer_type",
                 "transactions", "sales", "avg_transaction"]


def _decode(c: Column, table: dict[str, str]) -> Column:
    out = F.lit(UNKNOWN)
    for code, label in table.items():
        out = F.when(c == code, F.lit(label)).otherwise(out)
    return out


def clean_rows(raw: DataFrame) -> DataFrame:
    """Clean weekly rows from raw ones (repeated identical rows count once)."""
    week = parse_day_month_short_year("week_date")
    seg_missing = F.col("segment").isNull() | (F.col("segment") == "null")
    segment = F.when(seg_missing, F.lit(UNKNOWN)).otherwise(F.col("segment"))
    age = F.when(seg_missing, F.lit(UNKNOWN)).otherwise(
        _decode(F.substring(F.col("segment"), -1, 1), AGE_BANDS))
    demo = F.when(seg_missing, F.lit(UNKNOWN)).otherwise(
        _decode(F.substring(F.col("segment"), 1, 1), DEMOGRAPHICS))
    return raw.distinct().select(
        week.alias("week_date"),
        sunday_week(week).alias("week_number"),
        F.month(week).alias("month_number"),
        F.year(week).alias("calendar_year"),
        "region", "platform", segment.alias("segment"), age.alias("age_band"),
        demo.alias("demographic"), "customer_type", "transactions", "sales",
        round_half_up_ratio("sales", "transactions", 2, 12).alias("avg_transaction"))


def weekly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean weekly sales rows, lazily (see :func:`clean_weekly_sales`)."""
    return clean_rows(read_table(spark, data_dir, "weekly_sales"))


def clean_weekly_sales(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the clean weekly sales table to a new location and return it.

    week_number counts Sunday-based weeks (0-53); segment 'null' or NULL
    becomes 'unknown'; unlisted codes pass through with unknown age band and
    demographic; avg_transaction is sales / transactions rounded half away
    from zero to 2 places (NULL when there are no transactions).  Week dates
    that do not parse or are not Mondays are counted in the log.
    Columns: week_date date, week_number int, month_number int, calendar_year int,
    region string, platform string, segment string, age_band string, demographic string,
    customer_type string, transactions int, sales bigint, avg_transaction decimal(12,2).
    """
    seen = Observation("weekly rows")
    rows = weekly_rows(spark, data_dir).observe(
        seen, F.count_if(F.col("week_date").isNull()).alias("unparsed"),
        F.count_if(F.dayofweek("week_date") != 2).alias("not_monday"))
    table = materialize(spark, rows, "clean_weekly_sales", path)
    if any(problems := (seen.get["unparsed"], seen.get["not_monday"])):
        log.warning("clean_weekly_sales: %d rows whose week date does not parse, %d off a Monday",
                    *problems)
    return table


def _dated(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_rows(spark, data_dir).where(F.col("week_date").isNotNull())


def missing_weeks(spark: SparkSession, data_dir: str, lo: int = 0, hi: int = 53) -> DataFrame:
    """Week numbers in ``lo..hi`` without any dated sales row in any year.

    Columns: week_number int.
    """
    present = _dated(spark, data_dir).select("week_number").distinct()
    spine = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("week_number"))
    return spine.join(present, "week_number", "left_anti")


def totals_by_year_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and sales per calendar year (NULL for undated rows) and platform.

    Columns: calendar_year int, platform string, transactions bigint, sales bigint.
    """
    return (weekly_rows(spark, data_dir).groupBy("calendar_year", "platform")
            .agg(F.sum(F.col("transactions").cast("bigint")).alias("transactions"),
                 F.sum("sales").alias("sales")))


def sales_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per region and calendar month, years kept apart.

    Columns: region string, calendar_year int, month_number int, sales bigint.
    """
    return (_dated(spark, data_dir).groupBy("region", "calendar_year", "month_number")
            .agg(F.sum("sales").alias("sales")))


def platform_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each platform's percent of monthly sales.

    Columns: calendar_year int, month_number int, platform string, sales bigint, pct double.
    """
    sums = (_dated(spark, data_dir).groupBy("calendar_year", "month_number", "platform")
            .agg(F.sum("sales").alias("sales")))
    return with_share(sums, "sales", ["calendar_year", "month_number"])


def demographic_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each demographic's percent of yearly sales, unknown included.

    Columns: calendar_year int, demographic string, sales bigint, pct double.
    """
    sums = (_dated(spark, data_dir).groupBy("calendar_year", "demographic")
            .agg(F.sum("sales").alias("sales")))
    return with_share(sums, "sales", ["calendar_year"])


def retail_sales_by_age_demographic(spark: SparkSession, data_dir: str,
                                    platform: str = "Retail") -> DataFrame:
    """Sales of one platform by age band and demographic, with each pair's share.

    Columns: age_band string, demographic string, sales bigint, pct double.
    """
    sums = (weekly_rows(spark, data_dir).where(F.col("platform") == platform)
            .groupBy("age_band", "demographic").agg(F.sum("sales").alias("sales")))
    return with_share(sums, "sales")


def avg_transaction_by_year_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per transaction per year and platform: ratio of sums and mean of row averages.

    Columns: calendar_year int, platform string, weighted_avg double, row_avg double.
    """
    return (_dated(spark, data_dir).groupBy("calendar_year", "platform")
            .agg(ratio(F.sum("sales"), F.sum("transactions")).alias("weighted_avg"),
                 F.avg(F.col("avg_transaction").cast("double")).alias("row_avg")))


def _window_sums(df: DataFrame, keys: list[str], baseline_week: int, spans=SPANS,
                 every_key: bool = False) -> DataFrame:
    """Per key and span n: sales of weeks [b-n, b-1] and [b, b+n-1], change and percent.

    With ``every_key``, keys without a row in these weeks are returned too, with sums of 0.
    """
    wk = F.col("week_number")
    aggs = []
    for n in spans:
        aggs.append(F.sum(F.when(wk.between(baseline_week - n, baseline_week - 1), F.col("sales")))
                    .alias(f"before_{n}"))
        aggs.append(F.sum(F.when(wk.between(baseline_week, baseline_week + n - 1), F.col("sales")))
                    .alias(f"after_{n}"))
    widest = max(spans)
    near = df if every_key else df.where(
        wk.between(baseline_week - widest, baseline_week + widest - 1))
    sums = near.groupBy(*keys).agg(*aggs) if keys else near.agg(*aggs)
    per_span = F.explode(F.array(*[
        F.struct(F.lit(n).alias("weeks"),
                 F.coalesce(F.col(f"before_{n}"), F.lit(0)).cast("bigint").alias("before_sales"),
                 F.coalesce(F.col(f"after_{n}"), F.lit(0)).cast("bigint").alias("after_sales"))
        for n in spans]))
    return (sums.select(*keys, per_span.alias("s"))
            .select(*keys, "s.weeks", "s.before_sales", "s.after_sales")
            .withColumn("change", F.col("after_sales") - F.col("before_sales"))
            .withColumn("pct", pct("change", "before_sales")))


def before_after_baseline(spark: SparkSession, data_dir: str, baseline: dt.date = BASELINE
                          ) -> DataFrame:
    """Sales in the n weeks before and from the baseline week of its year, for n = 4 and 12.

    Columns: weeks int, before_sales bigint, after_sales bigint, change bigint, pct double.
    """
    b = _sunday_week_of(baseline)
    rows = _dated(spark, data_dir).where(F.col("calendar_year") == baseline.year)
    return _window_sums(rows, [], b)


def before_after_all_years(spark: SparkSession, data_dir: str, baseline: dt.date = BASELINE
                           ) -> DataFrame:
    """The before/after comparison at the baseline's week numbers in every year present.

    Columns: calendar_year int, weeks int, before_sales bigint, after_sales bigint,
    change bigint, pct double.
    """
    b = _sunday_week_of(baseline)
    return _window_sums(_dated(spark, data_dir), ["calendar_year"], b, every_key=True)


def worst_impact_dimension(spark: SparkSession, data_dir: str, baseline: dt.date = BASELINE,
                           weeks: int = 12, dimensions=IMPACT_DIMENSIONS) -> DataFrame:
    """For each dimension, the value whose sales fell most (smallest percent change), ties kept.

    The dimensions are unpivoted so one scan and one aggregate cover all of them.
    Columns: dimension string, value string, before_sales bigint, after_sales bigint, pct double.
    """
    b = _sunday_week_of(baseline)
    rows = _dated(spark, data_dir).where(F.col("calendar_year") == baseline.year)
    long = rows.select("week_number", "sales", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
        for d in dimensions])).alias("d")).select("week_number", "sales", "d.dimension", "d.value")
    long = long.where(F.col("value").isNotNull() & (F.lower(F.col("value")) != UNKNOWN))
    sums = _window_sums(long, ["dimension", "value"], b, spans=(weeks,))
    worst = top_with_ties(sums, "pct", 1, partition_by=["dimension"], ascending=True)
    return worst.select("dimension", "value", "before_sales", "after_sales", "pct")


def _sunday_week_of(day: dt.date) -> int:
    """Sunday-based week number of a date, as :func:`bizlens.functions.sunday_week` computes it."""
    sunday_index = (day.isoweekday() % 7) + 1  # Sunday = 1 ... Saturday = 7
    return (day.timetuple().tm_yday + 7 - sunday_index) // 7


def week_date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct week-date text with its parsed date, weekday and row count.

    Week dates should all be Mondays; this lists every text as delivered so
    that unparsable or off-day dates can be traced to their rows.
    Columns: week_date_text string, week_date date, weekday string, is_monday boolean, rows bigint.
    """
    raw = read_table(spark, data_dir, "weekly_sales").distinct()
    counts = raw.groupBy(F.col("week_date").alias("week_date_text")).agg(
        F.count(F.lit(1)).alias("rows"))
    parsed = parse_day_month_short_year("week_date_text")
    return counts.select(
        "week_date_text", parsed.alias("week_date"),
        F.date_format(parsed, "EEEE").alias("weekday"),
        F.coalesce(F.dayofweek(parsed) == 2, F.lit(False)).alias("is_monday"), "rows")


def seasonal_forecast(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Learn each series' level and each platform's seasons from weekly sales.

    The first table has ``region``, ``platform`` and ``level``: mean weekly sales, each
    earlier year counting half as much as the next.  The second has ``platform``, ``slot`` (one of 52
    weeks; dates 364 days apart share one) and ``season``, the factor by which that week's
    sales differ from their year's mean over all regions.  A platform's seasons move away from
    1 only as far as their distances stand out from the spread between series and years.
    """
    series = ["region", "platform"]
    years = history.groupBy(*series, "calendar_year").agg(F.avg("actual_sales").alias("mean"))
    newest = F.max("calendar_year").over(Window.partitionBy(*series))
    weight = F.pow(F.lit(0.5), newest - F.col("calendar_year"))
    levels = (years.withColumn("weight", weight).groupBy(*series)
              .agg((F.sum(F.col("weight") * F.col("mean")) / F.sum("weight")).alias("level")))
    relative = F.try_divide(F.col("actual_sales"), F.col("mean"))
    slots = (history.join(years, [*series, "calendar_year"]).groupBy("platform", _week_slot("week_date").alias("slot"))
             .agg((F.avg(relative) - 1).alias("distance"), (F.var_samp(relative) / F.count(relative)).alias("noise")))
    by_platform = Window.partitionBy("platform")
    seasonal = F.avg(F.col("distance") * F.col("distance")).over(by_platform)
    trust = F.greatest(F.lit(0.0), 1 - F.try_divide(F.avg("noise").over(by_platform), seasonal))
    return levels, slots.select("platform", "slot", (1 + F.col("distance") * F.coalesce(trust, F.lit(0.0))).alias("season"))


def _week_slot(week: str) -> Column:
    return F.pmod(F.floor(F.unix_date(week) / 7), F.lit(52))


def next_season_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's weekly sales per region and platform, and the same forecast made for the latest year.

    Rows of kind ``check`` compare the latest year's sales with what earlier years
    would have forecast; rows of kind ``plan`` forecast the weeks 364 days later from all
    years (see :func:`seasonal_forecast`).  A series without sales to learn from has no forecast.
    Columns: kind string, region string, platform string, week_date date, actual_sales bigint,
    forecast_sales double.
    """
    series = ["region", "platform"]
    weekly = pin(_dated(spark, data_dir).groupBy(*series, "week_date", "calendar_year")
                 .agg(F.sum("sales").alias("actual_sales")), "weekly_series")
    latest = F.lit(weekly.agg(F.max("calendar_year")).first()[0]).cast("int")
    this_year = weekly.where(F.col("calendar_year") == latest)
    weeks = F.broadcast(this_year.agg(F.collect_set("week_date").alias("weeks")))  # one row; a year has at most 366 dates
    wanted = weekly.select(*series).distinct().crossJoin(weeks).select(*series, F.explode("weeks").alias("week_date"))
    checks = wanted.join(this_year.drop("calendar_year"), [*series, "week_date"], "left")
    plans = wanted.withColumn("week_date", F.date_add("week_date", 364)).withColumn("actual_sales", F.lit(None).cast("bigint"))

    def forecast(kind: str, rows: DataFrame, history: DataFrame) -> DataFrame:
        levels, seasons = seasonal_forecast(history)
        expected = F.greatest(F.col("level") * F.coalesce("season", F.lit(1.0)), F.col("level") * 0)
        return (rows.join(levels, series, "left").withColumn("slot", _week_slot("week_date")).join(seasons, ["platform", "slot"], "left")
                .select(F.lit(kind).alias("kind"), *series, "week_date", "actual_sales", expected.alias("forecast_sales")))

    return forecast("check", checks, weekly.where(F.col("calendar_year") < latest)).unionByName(forecast("plan", plans, weekly))
