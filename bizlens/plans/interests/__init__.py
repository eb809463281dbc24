"""Interest segments: a monthly panel of audience metrics per interest.

``interest_metrics`` holds one row per interest and month; ``interest_map``
names the interests.  Cleaning rebuilds each row's month as a date from its
year and month fields, drops rows without an interest id and keeps orphan
ids.  Later jobs rank interests per month, measure coverage, drop sparse
interests and find extremes.

Per-interest work partitions by interest id (at most one row per month each),
per-month rankings partition by month with a rank filter that Spark applies
as a group limit; global top-k lists use a distributed threshold rather than
an unpartitioned window over the panel.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import make_month_date, pct
from bizlens.operators import top_with_ties
from bizlens.sources import materialize, pin, read_table

log = logging.getLogger(__name__)

MIN_MONTHS = 6
PANEL_COLUMNS = ["month_date", "interest_id", "composition", "index_value", "ranking",
                 "percentile_ranking"]


def _with_month(raw: DataFrame) -> DataFrame:
    return raw.withColumn("month_date", make_month_date("_year", "_month"))


def panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned metric rows, lazily (see :func:`clean_interest_metrics`)."""
    raw = read_table(spark, data_dir, "interest_metrics").distinct()
    return _panel(raw)


def _panel(distinct_rows: DataFrame) -> DataFrame:
    return (_with_month(distinct_rows).where(F.col("interest_id").isNotNull())
            .select(*PANEL_COLUMNS))


def clean_interest_metrics(spark: SparkSession, data_dir: str, path: str | None = None
                           ) -> DataFrame:
    """Write the cleaned panel to a new location and return it; log the rows deleted.

    Repeated identical rows count once; rows without an interest id are
    deleted; month_date is the first day of (_year, _month), NULL when either
    is missing or invalid.  Orphan ids are kept.
    Columns: month_date date, interest_id bigint, composition double, index_value double,
    ranking int, percentile_ranking double.
    """
    seen = Observation("interest rows")
    raw = read_table(spark, data_dir, "interest_metrics").distinct().observe(
        seen, F.count_if(F.col("interest_id").isNull()).alias("deleted"))
    table = materialize(spark, _panel(raw), "clean_interest_metrics", path)
    if deleted := seen.get["deleted"]:
        log.warning("clean_interest_metrics: %d rows without an interest id deleted", deleted)
    return table


def _dated(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_rows(spark, data_dir).where(F.col("month_date").isNotNull())


def interest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interest_map").select(
        F.col("id").alias("interest_id"), "interest_name", "created_at")


def rows_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric rows per month before cleaning; rows without a month form their own group.

    Columns: month_date date, rows bigint.
    """
    raw = read_table(spark, data_dir, "interest_metrics").distinct()
    return _with_month(raw).groupBy("month_date").agg(F.count(F.lit(1)).alias("rows"))


def interest_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids in the metrics but not the map, and in the map but not the metrics.

    Columns: metric_ids bigint, map_ids bigint, not_in_map bigint, not_in_metrics bigint.
    """
    metric_ids = (read_table(spark, data_dir, "interest_metrics")
                  .where(F.col("interest_id").isNotNull())
                  .select(F.col("interest_id").alias("id"), F.lit(True).alias("in_metrics"))
                  .distinct())
    map_ids = (read_table(spark, data_dir, "interest_map").where(F.col("id").isNotNull())
               .select("id", F.lit(True).alias("in_map")).distinct())
    both = metric_ids.join(map_ids, "id", "full")
    in_metrics, in_map = F.coalesce("in_metrics", F.lit(False)), F.coalesce("in_map", F.lit(False))
    return both.agg(F.count_if(in_metrics).alias("metric_ids"),
                    F.count_if(in_map).alias("map_ids"),
                    F.count_if(in_metrics & ~in_map).alias("not_in_map"),
                    F.count_if(in_map & ~in_metrics).alias("not_in_metrics"))


def metric_rows_per_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows and distinct months per mapped interest (orphans drop out).

    Columns: interest_id bigint, interest_name string, rows bigint, months bigint.
    """
    counts = (panel_rows(spark, data_dir).groupBy("interest_id")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct("month_date").alias("months")))
    return (counts.join(interest_names(spark, data_dir), "interest_id")
            .select("interest_id", "interest_name", "rows", "months"))


def metrics_before_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric rows dated in a month before the month their interest was created.

    Columns: interest_id bigint, month_date date, created_at timestamp_ntz,
    composition double, ranking int.
    """
    joined = _dated(spark, data_dir).join(interest_names(spark, data_dir), "interest_id")
    created_month = F.trunc(F.col("created_at").cast("date"), "month")
    return (joined.where(F.col("month_date") < created_month)
            .select("interest_id", "month_date", "created_at", "composition", "ranking"))


def months_per_interest(dated: DataFrame) -> DataFrame:
    """Distinct months per interest (interest_id, months_present)."""
    return (dated.select("interest_id", "month_date").distinct()
            .groupBy("interest_id").agg(F.count(F.lit(1)).alias("months_present")))


def interest_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many interests appear in each number of months, with the cumulative share downwards.

    Columns: months_present bigint, interests bigint, cumulative_pct double, total_months bigint.
    """
    dated = pin(_dated(spark, data_dir).select("interest_id", "month_date").distinct(), "interest_months")
    levels = (months_per_interest(dated).groupBy("months_present")
              .agg(F.count(F.lit(1)).alias("interests")))
    total_months = dated.agg(F.count_distinct("month_date").alias("total_months"))
    # One row per coverage level (at most the number of months): tiny windows.
    down = Window.orderBy(F.col("months_present").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    return (levels.crossJoin(F.broadcast(total_months))
            .withColumn("cumulative_pct", pct(F.sum("interests").over(down),
                                              F.sum("interests").over(Window.partitionBy())))
            .select("months_present", "interests", "cumulative_pct", "total_months"))


def label_sparse(dated: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Add ``sparse``: true for interests present in fewer than ``min_months`` distinct months.

    The distinct months of an interest are counted with a window over the
    interest's rows (at most one set of months per interest), so the panel is
    read once and shuffled once by interest.
    """
    months = F.size(F.collect_set("month_date").over(Window.partitionBy("interest_id")))
    return dated.withColumn("sparse", months < min_months)


def dense_panel(spark: SparkSession, data_dir: str, min_months: int = MIN_MONTHS) -> DataFrame:
    """Dated cleaned rows of interests present in at least ``min_months`` months, lazily."""
    return label_sparse(_dated(spark, data_dir), min_months).where(~F.col("sparse")).drop("sparse")


def drop_sparse_interests(spark: SparkSession, data_dir: str, min_months: int = MIN_MONTHS,
                          path: str | None = None) -> DataFrame:
    """Remove interests present in fewer than ``min_months`` months and report per month.

    The rows of the kept interests are written to ``path`` (a new location by
    default).  The labelled panel is stored once, so that the written table and
    the report come from a single pass.
    Columns: month_date date, rows_kept bigint, rows_removed bigint, interests_left bigint,
    removed_pct double.
    """
    labelled = pin(label_sparse(_dated(spark, data_dir), min_months), "interest_panel_by_sparsity")
    materialize(spark, labelled.where(~F.col("sparse")).drop("sparse"), "dense_interest_panel", path)
    return (labelled.groupBy("month_date")
            .agg(F.count_if(~F.col("sparse")).alias("rows_kept"),
                 F.count_if("sparse").alias("rows_removed"),
                 F.count_distinct(F.when(~F.col("sparse"), F.col("interest_id")))
                 .alias("interests_left"))
            .withColumn("removed_pct",
                        pct("rows_removed", F.col("rows_kept") + F.col("rows_removed"))))


def composition_extremes(spark: SparkSession, data_dir: str, k: int = 10,
                         min_months: int = MIN_MONTHS) -> DataFrame:
    """The interests with the k highest and k lowest peak compositions, with the peak months.

    Columns: side string, interest_id bigint, interest_name string, month_date date,
    peak_composition double.
    """
    panel = dense_panel(spark, data_dir, min_months)
    w = Window.partitionBy("interest_id")
    # A few rows per interest, stored once and read by both lists and the final join.
    peaks = (panel.withColumn("peak_composition", F.max("composition").over(w))
             .where(F.col("composition") == F.col("peak_composition"))
             .select("interest_id", "month_date", "peak_composition"))
    peaks = pin(peaks, "interest_peaks")
    per_interest = peaks.select("interest_id", "peak_composition").distinct()
    top = (top_with_ties(per_interest, "peak_composition", k, pin_input=False)
           .withColumn("side", F.lit("top")))
    bottom = (top_with_ties(per_interest, "peak_composition", k, ascending=True, pin_input=False)
              .withColumn("side", F.lit("bottom")))
    chosen = top.unionByName(bottom).select("side", "interest_id")
    names = interest_names(spark, data_dir).select("interest_id", "interest_name")
    return (chosen.join(peaks, "interest_id").join(names, "interest_id", "left")
            .select("side", "interest_id", "interest_name", "month_date", "peak_composition"))


def lowest_avg_ranking(spark: SparkSession, data_dir: str, k: int = 5,
                       min_months: int = MIN_MONTHS) -> DataFrame:
    """The interests whose mean monthly ranking is among the k best (lowest), ties kept.

    Columns: interest_id bigint, interest_name string, avg_ranking double.
    """
    names = interest_names(spark, data_dir).select("interest_id", "interest_name")
    means = (dense_panel(spark, data_dir, min_months).join(names, "interest_id")
             .groupBy("interest_id", "interest_name")
             .agg(F.avg("ranking").cast("double").alias("avg_ranking")))
    return top_with_ties(means, "avg_ranking", k, ascending=True)


def most_volatile_interests(spark: SparkSession, data_dir: str, k: int = 5,
                            min_months: int = MIN_MONTHS) -> DataFrame:
    """The k interests whose percentile ranking varies most, with their extremes and months.

    Columns: interest_id bigint, interest_name string, volatility double, min_pct double,
    min_month date, max_pct double, max_month date.
    """
    p = F.col("percentile_ranking")
    stats = dense_panel(spark, data_dir, min_months).groupBy("interest_id").agg(
        F.stddev_samp(p).alias("volatility"),
        F.min(p).alias("min_pct"), F.max(p).alias("max_pct"),
        F.min(F.struct(p, F.col("month_date"))).alias("lo"),
        F.min(F.struct((-p).alias("neg"), F.col("month_date"))).alias("hi"))
    top = top_with_ties(stats, "volatility", k)
    names = interest_names(spark, data_dir).select("interest_id", "interest_name")
    return top.join(names, "interest_id", "left").select(
        "interest_id", "interest_name", "volatility", "min_pct",
        F.col("lo.month_date").alias("min_month"), "max_pct",
        F.col("hi.month_date").alias("max_month"))


# --- monthly leaderboards ------------------------------------------------------------

def score(composition: Column, index_value: Column) -> Column:
    """composition / index_value rounded half away from zero to 2 places, computed in decimals.

    NULL when index_value is 0.
    """
    c = composition.cast("decimal(20,6)")
    i = index_value.cast("decimal(20,6)")
    return F.when(i != 0, F.round(c / i, 2)).cast("double")


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated cleaned rows of mapped interests with their ``score``."""
    names = interest_names(spark, data_dir).select("interest_id", "interest_name")
    return (_dated(spark, data_dir).join(names, "interest_id")
            .withColumn("score", score(F.col("composition"), F.col("index_value"))))


def monthly_top_interests(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per month, interests whose score ranks within the top k (rank with gaps; ties add rows).

    Columns: month_date date, interest_id bigint, interest_name string, score double, rank int.
    """
    return (top_with_ties(scored(spark, data_dir), "score", k, partition_by=["month_date"],
                          rank_col="rank")
            .select("month_date", "interest_id", "interest_name", "score", "rank"))


def monthly_top_ten_mean(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Entries and mean score of each month's top list.

    Columns: month_date date, entries bigint, avg_score double.
    """
    return (monthly_top_interests(spark, data_dir, k).groupBy("month_date")
            .agg(F.count(F.lit(1)).alias("entries"), F.avg("score").alias("avg_score")))


def top_ten_appearances(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Months each interest spent in the monthly top list, with its mean score there.

    Columns: interest_id bigint, interest_name string, months bigint, avg_score double.
    """
    return (monthly_top_interests(spark, data_dir, k).groupBy("interest_id", "interest_name")
            .agg(F.count_distinct("month_date").alias("months"),
                 F.avg("score").alias("avg_score")))


def rolling_monthly_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly leader by score, the 3-month moving average of the top score, and earlier leaders.

    The leader is the highest score, lowest interest id on ties.  Months are
    the months present; rows start at the third month.
    Columns: month_date date, interest_id bigint, interest_name string, max_score double,
    moving_avg double, one_month_ago string, two_months_ago string.
    """
    rows = scored(spark, data_dir).where(F.col("score").isNotNull())
    leaders = (rows.groupBy("month_date")
               .agg(F.max(F.struct("score", (-F.col("interest_id")).alias("neg_id"),
                                   "interest_name")).alias("lead"))
               .select("month_date", (-F.col("lead.neg_id")).alias("interest_id"),
                       F.col("lead.interest_name").alias("interest_name"),
                       F.col("lead.score").alias("max_score")))
    # One row per month present: the month-ordered window is tiny.
    w = Window.orderBy("month_date")
    label = F.format_string("%s : %.2f", F.col("interest_name"), F.col("max_score"))
    return (leaders.withColumn("label", label)
            .withColumn("moving_avg", F.avg("max_score").over(w.rowsBetween(-2, 0)))
            .withColumn("one_month_ago", F.lag("label", 1).over(w))
            .withColumn("two_months_ago", F.lag("label", 2).over(w))
            .withColumn("n", F.row_number().over(w))
            .where(F.col("n") >= 3)
            .select("month_date", "interest_id", "interest_name", "max_score", "moving_avg",
                    "one_month_ago", "two_months_ago"))
