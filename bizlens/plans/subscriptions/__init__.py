"""Subscriptions: a plan-change log where each plan holds until the customer's next row.

The log is ``subscriptions`` with repeated rows removed and rows without a
plan dropped.  A customer's steps are ordered by start date, then plan id.
Plans: 0 trial (free, 7 days), 1 basic monthly, 2 pro monthly, 3 pro annual,
4 churn.  All jobs partition by customer; a customer has a handful of steps,
so per-customer windows stay small however many customers there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.functions import month_start, pct
from bizlens.sources import read_table
from bizlens.sources.sinks import pin

REPORT_YEAR = 2024

# Plan catalogue: id, name and price (churn has no price).
PLANS = [
    (0, "trial", "0.00"),
    (1, "basic monthly", "9.90"),
    (2, "pro monthly", "19.90"),
    (3, "pro annual", "199.00"),
    (4, "churn", None),
]
TRIAL, BASIC, PRO_MONTHLY, PRO_ANNUAL, CHURN = 0, 1, 2, 3, 4
PAID_PLANS = (BASIC, PRO_MONTHLY, PRO_ANNUAL)
UPGRADE_CREDIT = "9.90"  # the basic price, credited on an upgrade from basic

_PLAN_SCHEMA = T.StructType([T.StructField("plan_id", T.IntegerType()),
                             T.StructField("plan_name", T.StringType()),
                             T.StructField("price_text", T.StringType())])


def plans(spark: SparkSession) -> DataFrame:
    """The five-row plan catalogue (plan_id, plan_name, price decimal(5,2))."""
    return (spark.createDataFrame(PLANS, _PLAN_SCHEMA)
            .select("plan_id", "plan_name", F.col("price_text").cast("decimal(5,2)").alias("price")))


def with_plans(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Left-join the catalogue (a literal five-row table, broadcast) on plan_id."""
    return df.join(F.broadcast(plans(spark)), "plan_id", "left")


def plan_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct log rows with a plan: customer_id, plan_id, start_date."""
    return (read_table(spark, data_dir, "subscriptions")
            .where(F.col("plan_id").isNotNull()).distinct())


def _steps_window() -> Window:
    return Window.partitionBy("customer_id").orderBy("start_date", "plan_id")


def steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with ``step`` (1-based), ``next_start_date`` and ``next_plan_id``, ``prev_plan_id``."""
    w = _steps_window()
    return (plan_log(spark, data_dir)
            .withColumn("step", F.row_number().over(w).cast("int"))
            .withColumn("next_start_date", F.lead("start_date").over(w))
            .withColumn("next_plan_id", F.lead("plan_id").over(w))
            .withColumn("prev_plan_id", F.lag("plan_id").over(w)))


def _in_year(c: str, year: int) -> Column:
    # A date range rather than year(c) = y, so the filter reaches the Parquet scan.
    return F.col(c).between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))


def plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's plan changes in order with plan name, price and the next step's date.

    Columns: customer_id bigint, step int, plan_id int, plan_name string,
    price decimal(5,2), start_date date, next_start_date date.
    """
    return with_plans(spark, steps(spark, data_dir)).select(
        "customer_id", "step", "plan_id", "plan_name", "price", "start_date", "next_start_date")


def trial_starts_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers starting a trial in each calendar month.

    Columns: month_start date, trials bigint.
    """
    return (plan_log(spark, data_dir).where(F.col("plan_id") == TRIAL)
            .groupBy(month_start("start_date").alias("month_start"))
            .agg(F.count_distinct("customer_id").alias("trials")))


def plan_starts_after_year(spark: SparkSession, data_dir: str,
                           year: int = REPORT_YEAR) -> DataFrame:
    """Log rows dated after the report year, counted per plan.

    Columns: plan_id int, plan_name string, events bigint.
    """
    counts = (plan_log(spark, data_dir).where(F.col("start_date") > F.lit(dt.date(year, 12, 31)))
              .groupBy("plan_id").agg(F.count(F.lit(1)).alias("events")))
    return with_plans(spark, counts).select("plan_id", "plan_name", "events")


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who ever churned, and who churned straight after the trial, with percents.

    Columns: customers bigint, churned bigint, churn_pct double,
    churned_after_trial bigint, churn_after_trial_pct double.
    """
    per_customer = steps(spark, data_dir).groupBy("customer_id").agg(
        F.bool_or(F.col("plan_id") == CHURN).alias("churned"),
        F.bool_or((F.col("step") == 2) & (F.col("plan_id") == CHURN)).alias("churn2"),
        F.bool_or((F.col("step") == 1) & (F.col("plan_id") == TRIAL)).alias("trial1"))
    out = per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("churned").alias("churned"),
        F.count_if(F.col("trial1") & F.col("churn2")).alias("churned_after_trial"))
    return out.select("customers", "churned", pct("churned", "customers").alias("churn_pct"),
                      "churned_after_trial",
                      pct("churned_after_trial", "customers").alias("churn_after_trial_pct"))


def plan_after_trial_mix(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Distribution of the plan held at step ``n``, as a share of all customers in the log.

    Columns: plan_id int, plan_name string, customers bigint, pct double.
    """
    s = steps(spark, data_dir)
    # Every customer has one first step, so the plans' first steps add up to all customers.
    first = (F.col("step") == 1) & F.col("customer_id").isNotNull()
    per_plan = (s.groupBy("plan_id").agg(F.count_if(F.col("step") == n).alias("customers"),
                                         F.count_if(first).alias("__first"))
                .withColumn("all_customers", F.sum("__first").over(Window.partitionBy())))
    return (with_plans(spark, per_plan.where(F.col("customers") > 0))
            .select("plan_id", "plan_name", "customers",
                    pct("customers", "all_customers").alias("pct")))


def plan_mix_as_of(spark: SparkSession, data_dir: str,
                   as_of: dt.date = dt.date(REPORT_YEAR, 12, 31)) -> DataFrame:
    """Distribution of customers by the plan held on ``as_of`` (their last step on or before it).

    The last step is the largest (start_date, plan_id) pair, found with one
    aggregate per customer instead of a sort.
    Columns: plan_id int, plan_name string, customers bigint, pct double.
    """
    current = (plan_log(spark, data_dir).where(F.col("start_date") <= F.lit(as_of))
               .groupBy("customer_id")
               .agg(F.max(F.struct("start_date", "plan_id")).alias("last")))
    counts = current.groupBy(F.col("last.plan_id").alias("plan_id")).agg(
        F.count(F.lit(1)).alias("customers"))
    shares = counts.withColumn("pct", pct("customers", F.sum("customers").over(
        Window.partitionBy())))
    return with_plans(spark, shares).select("plan_id", "plan_name", "customers", "pct")


def annual_upgrades_in_year(spark: SparkSession, data_dir: str,
                            year: int = REPORT_YEAR) -> DataFrame:
    """Distinct customers who started the pro annual plan during ``year``.

    Columns: customers bigint.
    """
    return (plan_log(spark, data_dir)
            .where((F.col("plan_id") == PRO_ANNUAL) & _in_year("start_date", year))
            .agg(F.count_distinct("customer_id").alias("customers")))


def trial_to_annual_days(spark: SparkSession, data_dir: str, width: int = 30) -> DataFrame:
    """Days from trial start to pro annual start: overall mean and ``width``-day buckets.

    bucket = max(0, ceil(days / width) - 1), labelled '1-30', '31-60', ...
    Columns: bucket int, label string, customers bigint, avg_days double,
    all_customers bigint, all_avg_days double.
    """
    per_customer = (plan_log(spark, data_dir).groupBy("customer_id").agg(
        F.min(F.when(F.col("plan_id") == TRIAL, F.col("start_date"))).alias("trial"),
        F.min(F.when(F.col("plan_id") == PRO_ANNUAL, F.col("start_date"))).alias("annual"))
        .where(F.col("trial").isNotNull() & F.col("annual").isNotNull())
        .select(F.datediff("annual", "trial").alias("days")))
    bucket = F.greatest(F.ceil(F.col("days") / F.lit(float(width))) - 1, F.lit(0)).cast("int")
    buckets = (per_customer.groupBy(bucket.alias("bucket"))
               .agg(F.count(F.lit(1)).alias("customers"),
                    F.sum("days").alias("days_sum")))
    everyone = Window.partitionBy()
    return buckets.select(
        "bucket",
        F.concat((F.col("bucket") * width + 1).cast("string"), F.lit("-"),
                 (F.col("bucket") * width + width).cast("string")).alias("label"),
        "customers",
        (F.col("days_sum") / F.col("customers")).cast("double").alias("avg_days"),
        F.sum("customers").over(everyone).alias("all_customers"),
        (F.sum("days_sum").over(everyone) / F.sum("customers").over(everyone))
        .cast("double").alias("all_avg_days"))


def plan_transition_matrix(spark: SparkSession, data_dir: str,
                           year: int = REPORT_YEAR) -> DataFrame:
    """Distinct customers per consecutive (from_plan, to_plan) pair whose earlier step is in ``year``.

    Columns: from_plan int, to_plan int, customers bigint.
    """
    return (steps(spark, data_dir)
            .where(_in_year("start_date", year) & F.col("next_plan_id").isNotNull())
            .groupBy(F.col("plan_id").alias("from_plan"), F.col("next_plan_id").alias("to_plan"))
            .agg(F.count_distinct("customer_id").alias("customers")))


def paid_periods(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Paid plans starting in ``year`` with a cutoff at the next paid start, else year end.

    Churn rows are dropped before the next row is found, so churn never ends a
    period.
    Columns: customer_id bigint, plan_id int, plan_name string, start_date date,
    cutoff_date date, amount decimal(5,2).
    """
    kept = plan_log(spark, data_dir).where(F.col("plan_id").isin(*PAID_PLANS)
                                           & _in_year("start_date", year))
    w = _steps_window()
    periods = kept.withColumn("cutoff_date", F.coalesce(F.lead("start_date").over(w),
                                                        F.lit(dt.date(year, 12, 31))))
    return with_plans(spark, periods).select(
        "customer_id", "plan_id", "plan_name", "start_date", "cutoff_date",
        F.col("price").alias("amount"))


def _anniversary_on_or_after(anchor: Column, day: Column) -> Column:
    """First monthly anniversary of ``anchor`` (k months later, no drift) on or after ``day``."""
    months = (F.year(day) - F.year(anchor)) * 12 + F.month(day) - F.month(anchor)
    candidate = F.add_months(anchor, months)
    return F.when(candidate >= day, candidate).otherwise(F.add_months(anchor, months + 1))


def billing_schedule(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Every payment dated in ``year`` under the billing rules.

    A paid step starting on s lasts until the next step's date e (or
    indefinitely).  Monthly plans are paid on s and each monthly anniversary
    before e, the annual plan on s and each yearly anniversary before e; the
    k-th anniversary is ``add_months(s, k)``, so a start on the 31st does not
    drift after a short month.  A move from pro monthly to pro annual takes
    effect on the monthly plan's first anniversary on or after the move; a move
    from basic to a pro plan starts at once with the basic price credited on
    its first payment.  Payments are generated per step with
    ``explode(sequence(...))``, bounded by the report year.
    Columns: customer_id bigint, payment_date date, plan_id int, plan_name string,
    amount decimal(7,2), payment_no int.
    """
    year_start, year_end = F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))
    w = _steps_window()
    s = (plan_log(spark, data_dir)
         .withColumn("next_start", F.lead("start_date").over(w))
         .withColumn("next_plan", F.lead("plan_id").over(w))
         .withColumn("prev_plan", F.lag("plan_id").over(w))
         .withColumn("prev_start", F.lag("start_date").over(w))
         .where(F.col("plan_id").isin(*PAID_PLANS)))
    deferred_start = (F.col("plan_id") == PRO_ANNUAL) & (F.col("prev_plan") == PRO_MONTHLY)
    deferred_end = (F.col("plan_id") == PRO_MONTHLY) & (F.col("next_plan") == PRO_ANNUAL)
    s = s.select(
        "customer_id", "plan_id", "prev_plan",
        F.when(deferred_start, _anniversary_on_or_after(F.col("prev_start"), F.col("start_date")))
        .otherwise(F.col("start_date")).alias("eff_start"),
        F.when(deferred_end, _anniversary_on_or_after(F.col("start_date"), F.col("next_start")))
        .otherwise(F.col("next_start")).alias("eff_end"))
    step_months = F.when(F.col("plan_id") == PRO_ANNUAL, 12).otherwise(1)
    horizon = F.least(F.coalesce(F.col("eff_end"), F.date_add(year_end, 1)),
                      F.date_add(year_end, 1))
    span = ((F.year(horizon) - F.year("eff_start")) * 12
            + F.month(horizon) - F.month("eff_start"))
    n = F.floor(span / step_months).cast("int")
    payments = (s.where(F.col("eff_start") <= year_end)
                .withColumn("k", F.explode(F.sequence(F.lit(0), F.greatest(n, F.lit(0)))))
                .withColumn("payment_date", F.add_months("eff_start", F.col("k") * step_months))
                .where((F.col("payment_date") < horizon) & (F.col("payment_date") >= year_start)))
    payments = with_plans(spark, payments)
    credit = F.when((F.col("k") == 0) & (F.col("prev_plan") == BASIC)
                    & F.col("plan_id").isin(PRO_MONTHLY, PRO_ANNUAL),
                    F.lit(UPGRADE_CREDIT).cast("decimal(5,2)")).otherwise(F.lit(0))
    wn = Window.partitionBy("customer_id").orderBy("payment_date")
    return payments.select(
        "customer_id", "payment_date", "plan_id", "plan_name",
        (F.col("price") - credit).cast("decimal(7,2)").alias("amount"),
        F.row_number().over(wn).cast("int").alias("payment_no"))


def churn_after_paid_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn steps per plan held just before churning, with their share of all churn steps.

    Shows which plan customers leave from: the trial, or one of the paid plans.
    Columns: plan_id int, plan_name string, churns bigint, pct double.
    """
    left = (steps(spark, data_dir).where(F.col("next_plan_id") == CHURN)
            .groupBy("plan_id").agg(F.count(F.lit(1)).alias("churns")))
    shares = left.withColumn("pct", pct("churns", F.sum("churns").over(Window.partitionBy())))
    return with_plans(spark, shares).select("plan_id", "plan_name", "churns", "pct")


def monthly_billing_revenue(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
                            ) -> DataFrame:
    """Billed amount, payments and paying customers per month of the billing schedule.

    Columns: month_start date, payments bigint, customers bigint, amount decimal(17,2).
    """
    return (billing_schedule(spark, data_dir, year)
            .groupBy(month_start("payment_date").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.sum("amount").alias("amount")))


def trial_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of trial start, the share of customers on a paid plan k months later.

    Customers are checked on the trial's day of each later month, or on the last
    day of a shorter month.  A month is listed once it lies wholly before the latest
    start in the log, so that every customer of the cohort can be checked.
    Columns: cohort_month date, months int, customers bigint, paying bigint, pct double.
    """
    def month_of(day: str) -> Column:
        return F.year(day) * 12 + F.month(day)

    first = _steps_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    log = pin(steps(spark, data_dir)
              .withColumn("trial_start", F.first("start_date").over(first))
              .withColumn("first_plan", F.first("plan_id").over(first)), "plan_steps")
    latest = F.broadcast(log.agg(F.max("start_date").alias("latest")))
    cohort = (log.where(F.col("first_plan") == 0).crossJoin(latest)
              .withColumn("cohort_month", F.trunc("trial_start", "month").cast("date"))
              .withColumn("last", month_of("latest") - month_of("trial_start") - 1))
    sizes = (cohort.where(F.col("step") == 1).groupBy("cohort_month", "last")
             .agg(F.count(F.lit(1)).alias("customers")).where(F.col("last") >= 1)
             .withColumn("months", F.explode(F.sequence(F.lit(1), F.col("last")))))
    # A step is the last one on every day from its start to before the next start.
    since = F.greatest(F.lit(1), month_of("start_date") - month_of("trial_start"))
    until = F.least("last", F.coalesce(month_of("next_start_date") - month_of("trial_start"), "last"))
    check = F.add_months("trial_start", F.col("months"))
    paying = (cohort.where(F.col("plan_id").isin(*PAID_PLANS) & (since <= until))
              .withColumn("months", F.explode(F.sequence(since, until)))
              .where((F.col("start_date") <= check)
                     & (F.col("next_start_date").isNull() | (check < F.col("next_start_date"))))
              .groupBy("cohort_month", "months").agg(F.count(F.lit(1)).alias("paying")))
    return (sizes.join(paying, ["cohort_month", "months"], "left")
            .withColumn("paying", F.coalesce("paying", F.lit(0)))
            .select("cohort_month", "months", "customers", "paying", pct("paying", "customers").alias("pct")))


def recurring_revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly recurring revenue and what changed it between two months' ends.

    A customer is worth the monthly price of the plan held at a month's end, a twelfth of
    the annual price for the annual plan.  Only months in which a customer took a step
    can change that, so the log shrinks to one row for each of these before it is
    compared month by month; totals then run over one row per calendar month.
    Columns: month_start date, opening double, new_revenue double, returning_revenue double,
    expansion double, contraction double, churned double, closing double,
    paying_customers bigint.
    """
    log = plan_log(spark, data_dir).where(F.col("start_date").isNotNull())
    # Yearly amounts are whole cents for every plan, so sums are exact.
    yearly = F.when(F.col("plan_id") == PRO_ANNUAL, F.col("price")).when(
        F.col("plan_id").isin(BASIC, PRO_MONTHLY), F.col("price") * 12).otherwise(0).cast("decimal(9,2)")
    by_month = Window.partitionBy("customer_id").orderBy("month_start")
    earlier = by_month.rowsBetween(Window.unboundedPreceding, -1)
    held = (with_plans(spark, log).groupBy("customer_id", month_start("start_date").alias("month_start"))
            .agg(F.max_by(yearly, F.struct("start_date", "plan_id")).alias("now"))
            .withColumn("best", F.coalesce(F.max("now").over(earlier), F.lit(0)))
            .withColumn("before", F.coalesce(F.lag("now").over(by_month), F.lit(0)))
            .withColumn("change", F.col("now") - F.col("before")))
    rises, falls, unpaid = F.col("change") > 0, F.col("change") < 0, F.col("before") == 0
    kinds = {"new_revenue": rises & (F.col("best") == 0), "returning_revenue": rises & unpaid & (F.col("best") > 0),
             "expansion": rises & ~unpaid, "contraction": falls & (F.col("now") > 0), "churned": falls & (F.col("now") == 0)}
    moved = held.groupBy("month_start").agg(
        F.sum("change").alias("net"), F.sum((F.col("now") > 0).cast("int") - (F.col("before") > 0).cast("int")).alias("joined"),
        *[F.sum(F.when(kind, F.abs("change"))).alias(name) for name, kind in kinds.items()])
    months = log.agg(F.min(month_start("start_date")).alias("first"), F.max(month_start("start_date")).alias("last")).select(
        F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month_start"))
    so_far = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)

    def monthly(amount: Column) -> Column:
        return F.coalesce(amount, F.lit(0)).cast("double") / 12

    totals = (months.join(moved, "month_start", "left").withColumn("total", F.coalesce(F.sum("net").over(so_far), F.lit(0)))
              .withColumn("paying", F.coalesce(F.sum("joined").over(so_far), F.lit(0))))
    return totals.select(
        "month_start", monthly(F.col("total") - F.coalesce("net", F.lit(0))).alias("opening"), *[monthly(F.col(name)).alias(name) for name in kinds],
        monthly(F.col("total")).alias("closing"), F.col("paying").cast("bigint").alias("paying_customers"))


def churn_odds(log: DataFrame, until: Column, horizon: int = 90, band_days: int = 30, bands: int = 24, prior: float = 2.0) -> DataFrame:
    """How often customers churned within ``horizon`` days, by plan and time on that plan.

    Every stay on a paid plan is looked at once in each band of ``band_days`` that it
    reached, but only where the whole horizon lies before ``until``.  A band's rate leans
    towards its plan's, and that towards the rate of all plans, each with the weight of ``prior``
    looks.  All looks in the last band count together, however long the stay.
    Returns ``plan_id``, ``band`` and ``risk`` for every paid plan and band.
    """
    w = _steps_window()
    later = w.rowsBetween(1, Window.unboundedFollowing)
    churned_on = F.min(F.when(F.col("plan_id") == CHURN, F.col("start_date"))).over(later)
    stays = (log.withColumn("churned_on", churned_on).withColumn("left_on", F.lead("start_date").over(w))
             .where(F.col("plan_id").isin(*PAID_PLANS))
             # A look lies in the middle of its band, before the customer's next step and a horizon before the end.
             .withColumn("days", F.datediff(F.least(F.coalesce(F.date_sub("left_on", 1), until), F.date_sub(until, horizon)), "start_date"))
             .where(F.col("days") >= band_days // 2))
    reached = F.floor((F.col("days") - band_days // 2) / band_days)
    looks = stays.select("plan_id", "start_date", "churned_on", F.explode(F.sequence(F.lit(0).cast("bigint"), reached)).alias("at"))
    days_to_churn = F.datediff("churned_on", "start_date") - (F.col("at") * band_days + band_days // 2)
    seen = (looks.groupBy("plan_id", F.least("at", F.lit(bands - 1)).cast("int").alias("band"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(days_to_churn <= horizon).alias("churned")))
    grid = (log.sparkSession.range(bands).select(F.col("id").cast("int").alias("band"), F.explode(F.array(*map(F.lit, PAID_PLANS))).alias("plan_id")))
    table = grid.join(seen, ["plan_id", "band"], "left").fillna(0, ["n", "churned"])

    def total(column: str, *keys: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*keys))

    overall = total("churned") / F.greatest(total("n"), F.lit(1))
    of_plan = (total("churned", "plan_id") + prior * overall) / (total("n", "plan_id") + prior)
    return table.select("plan_id", "band", ((F.col("churned") + prior * of_plan) / (F.col("n") + prior)).alias("risk"))


def churn_risk(spark: SparkSession, data_dir: str, horizon: int = 90, band_days: int = 30, bands: int = 24) -> DataFrame:
    """Every subscriber on a paid plan with the estimated chance of churning within ``horizon`` days.

    The log is split ``horizon`` days before its latest entry: risks are learned from
    rows up to that day alone (see :func:`churn_odds`), and ``churned`` tells from later rows what happened.
    Columns: customer_id bigint, plan_id int, risk double, churned boolean.
    """
    log = plan_log(spark, data_dir)
    as_of = F.date_sub(F.lit(log.agg(F.max("start_date")).first()[0]).cast("date"), horizon)
    past = log.where(F.col("start_date") <= as_of)
    late_churn = (F.col("plan_id") == CHURN) & (F.col("start_date") > as_of) & (F.col("start_date") <= F.date_add(as_of, horizon))
    last = F.max(F.when(F.col("start_date") <= as_of, F.struct("start_date", "plan_id")))
    customers = (log.groupBy("customer_id").agg(last.alias("last"), F.bool_or(late_churn).alias("churned"))
                 .select("customer_id", "last.plan_id", "churned",
                         F.least(F.floor(F.datediff(as_of, F.col("last.start_date")) / band_days), F.lit(bands - 1)).cast("int").alias("band"))
                 .where(F.col("plan_id").isin(*PAID_PLANS)))
    odds = churn_odds(past, as_of, horizon, band_days, bands)
    return customers.join(F.broadcast(odds), ["plan_id", "band"]).select("customer_id", "plan_id", "risk", "churned")
