"""Banking: node allocations of customers and their transaction ledger.

Allocations (``customer_nodes``) are validity intervals; the open one ends on
the sentinel 9999-12-31.  Transactions (``customer_transactions``) carry an
unsigned amount whose sign follows from the type: deposits add, purchases and
withdrawals subtract.  There is no transaction id, so identical rows are
separate transactions and are never deduplicated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import month_start, pct
from bizlens.sources import read_table
from bizlens.sources.sinks import pin

OPEN_END = dt.date(9999, 12, 31)
ALLOCATION_PERCENTS = {"p50": 50, "p80": 80, "p95": 95}


def allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node allocations; a row delivered twice counts once."""
    return read_table(spark, data_dir, "customer_nodes").distinct()


def allocation_days(alloc: DataFrame, open_end: dt.date = OPEN_END) -> DataFrame:
    """Allocations with ``is_open`` and, for closed ones, whole ``days`` from start to end."""
    is_open = F.col("end_date") == F.lit(open_end)
    return alloc.select("region_id", is_open.alias("is_open"),
                        F.when(~is_open, F.datediff("end_date", "start_date")).alias("days"))


def node_network_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct nodes, distinct customers and allocations over all regions together.

    Columns: nodes bigint, customers bigint, allocations bigint.
    """
    return allocations(spark, data_dir).agg(F.count_distinct("node_id").alias("nodes"),
                                            F.count_distinct("customer_id").alias("customers"),
                                            F.count(F.lit(1)).alias("allocations"))


def node_allocation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: allocation rows, distinct customers and distinct nodes.

    Consecutive stays of a customer on the same node are separate allocations.
    Columns: region_id int, allocations bigint, customers bigint, nodes bigint.
    """
    return (allocations(spark, data_dir).groupBy("region_id")
            .agg(F.count(F.lit(1)).alias("allocations"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.count_distinct("node_id").alias("nodes")))


def allocation_duration_stats(spark: SparkSession, data_dir: str,
                              open_end: dt.date = OPEN_END) -> DataFrame:
    """Days per closed allocation per region and overall (region_id NULL).

    closed and open count allocations, avg_days is the mean of closed days, and
    p50/p80/p95 are exact discrete percentiles of closed days.  The input first
    shrinks to counts per (region, days) value; one window pass over those few
    rows gives running and total counts, and one aggregate picks every figure.
    Columns: region_id int, closed bigint, open bigint, avg_days double, p50 int, p80 int, p95 int.
    """
    days = allocation_days(allocations(spark, data_dir), open_end)
    per_value = (days.groupBy("region_id", "is_open", "days")
                 .agg(F.count(F.lit(1)).alias("n")))
    overall = (per_value.groupBy("is_open", "days").agg(F.sum("n").alias("n"))
               .select(F.lit(None).cast("int").alias("region_id"), "is_open", "days", "n"))
    closed_n = F.when(~F.col("is_open"), F.col("n")).otherwise(F.lit(0))
    group = Window.partitionBy("region_id")
    running = group.orderBy(F.col("days").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0)
    # A few rows per region (one per distinct day value), so these windows are small.
    counted = (per_value.unionByName(overall)
               .withColumn("cum", F.sum(closed_n).over(running))
               .withColumn("closed", F.sum(closed_n).over(group)))
    reached = {name: (F.col("cum") * 100 >= F.lit(p) * F.col("closed")) & ~F.col("is_open")
               for name, p in ALLOCATION_PERCENTS.items()}
    return counted.groupBy("region_id").agg(
        F.max("closed").cast("bigint").alias("closed"),
        F.sum(F.when(F.col("is_open"), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("open"),
        F.try_divide(F.sum(F.when(~F.col("is_open"), F.col("n") * F.col("days"))),
                     F.max("closed")).cast("double").alias("avg_days"),
        *[F.min(F.when(cond, F.col("days"))).cast("int").alias(name)
          for name, cond in reached.items()])


def approx_allocation_duration_percentiles(spark: SparkSession, data_dir: str,
                                           open_end: dt.date = OPEN_END,
                                           accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p80/p95 of closed allocation days per region, for very large groups.

    A mergeable quantile sketch per region replaces the sort; ``closed`` stays exact.
    Columns: region_id int, closed bigint, p50 int, p80 int, p95 int.
    """
    days = allocation_days(allocations(spark, data_dir), open_end).where(~F.col("is_open"))
    return days.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("closed"),
        *[F.percentile_approx("days", p / 100.0, accuracy).cast("int").alias(name)
          for name, p in ALLOCATION_PERCENTS.items()])


# --- ledger -----------------------------------------------------------------

def normalized_type(c: str = "txn_type") -> Column:
    """Transaction type trimmed and lower-cased, so ' Deposit' and 'deposit' agree."""
    return F.lower(F.trim(F.col(c)))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ledger rows with a normalised ``txn_type``; identical rows are kept."""
    return (read_table(spark, data_dir, "customer_transactions")
            .withColumn("txn_type", normalized_type()))


def signed_amount(credit_types: tuple[str, ...] = ("deposit",),
                  debit_types: tuple[str, ...] = ("purchase", "withdrawal")) -> Column:
    """+amount for credit types, -amount for debit types, NULL otherwise."""
    t, a = F.col("txn_type"), F.col("txn_amount").cast("bigint")
    return F.when(t.isin(*credit_types), a).when(t.isin(*debit_types), -a)


def txn_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total amount per normalised transaction type (NULL type is its own row).

    Columns: txn_type string, txns bigint, total_amount bigint.
    """
    return (transactions(spark, data_dir).groupBy("txn_type")
            .agg(F.count(F.lit(1)).alias("txns"),
                 F.sum(F.col("txn_amount").cast("bigint")).alias("total_amount")))


def deposit_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean deposit count and mean deposit total over customers with a deposit.

    Columns: customers bigint, avg_deposits double, avg_deposit_amount double.
    """
    per_customer = (transactions(spark, data_dir).where(F.col("txn_type") == "deposit")
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n"),
                         F.sum(F.col("txn_amount").cast("bigint")).alias("amount")))
    return per_customer.agg(F.count(F.lit(1)).alias("customers"),
                            F.avg("n").cast("double").alias("avg_deposits"),
                            F.avg("amount").cast("double").alias("avg_deposit_amount"))


def monthly_activity_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, customers with more than one deposit and exactly one purchase or withdrawal.

    Every month with a transaction appears, with 0 when nobody qualifies.
    Columns: month_start date, customers bigint.
    """
    t = F.col("txn_type")
    per_customer = (transactions(spark, data_dir)
                    .groupBy("customer_id", month_start("txn_date").alias("month_start"))
                    .agg(F.count_if(t == "deposit").alias("d"),
                         F.count_if(t == "purchase").alias("p"),
                         F.count_if(t == "withdrawal").alias("w")))
    qualifies = (F.col("d") > 1) & ((F.col("p") == 1) | (F.col("w") == 1))
    return per_customer.groupBy("month_start").agg(F.count_if(qualifies).alias("customers"))


def monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed net flow per customer and active month (rows with unknown type or amount skipped)."""
    return (transactions(spark, data_dir)
            .select("customer_id", month_start("txn_date").alias("month_start"),
                    signed_amount().alias("signed"))
            .where(F.col("signed").isNotNull())
            .groupBy("customer_id", "month_start").agg(F.sum("signed").alias("net_flow")))


def closing_balances(flows: DataFrame) -> DataFrame:
    """Add the running closing balance per customer over months in date order."""
    w = (Window.partitionBy("customer_id").orderBy("month_start")
         .rowsBetween(Window.unboundedPreceding, 0))
    return flows.withColumn("closing_balance", F.sum("net_flow").over(w))


def monthly_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net flow and closing balance per customer and active month.

    The ledger is first reduced to one row per customer and month (a partial
    aggregate before the shuffle), so the running-sum window sorts at most one
    row per active month, however skewed a customer's activity is.
    Columns: customer_id bigint, month_start date, net_flow bigint, closing_balance bigint.
    """
    return closing_balances(monthly_flows(spark, data_dir)).select(
        "customer_id", "month_start", "net_flow", "closing_balance")


def balance_growth_share(spark: SparkSession, data_dir: str,
                         threshold_pct: float = 5.0) -> DataFrame:
    """Share of customers whose last closing balance exceeds their first by more than a threshold.

    growth = 100 * (last - first) / abs(first); a zero first balance never qualifies.
    Columns: customers bigint, qualifying bigint, pct double.
    """
    balances = monthly_closing_balance(spark, data_dir)
    ends = balances.groupBy("customer_id").agg(
        F.min_by("closing_balance", "month_start").alias("first"),
        F.max_by("closing_balance", "month_start").alias("last"))
    growth = F.try_divide((F.col("last") - F.col("first")).cast("double") * 100.0,
                          F.abs(F.col("first")).cast("double"))
    qualifies = (F.col("first") != 0) & (growth > threshold_pct)
    return (ends.agg(F.count(F.lit(1)).alias("customers"),
                     F.count_if(qualifies).alias("qualifying"))
            .withColumn("pct", pct("qualifying", "customers")))


def node_reallocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: allocations, real node changes, and stays that repeat the previous node.

    An allocation is a node change when the customer's previous allocation (by
    start date) was on another node; a customer's first allocation is neither a
    change nor a repeat.  Allocation counts include consecutive stays on one
    node, which this separates out.
    Columns: region_id int, allocations bigint, node_changes bigint, repeated_stays bigint.
    """
    w = Window.partitionBy("customer_id").orderBy("start_date", "end_date", "node_id")
    prev = F.lag("node_id").over(w)
    marked = allocations(spark, data_dir).withColumn("prev_node", prev)
    return marked.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("allocations"),
        F.count_if(F.col("prev_node").isNotNull() & (F.col("prev_node") != F.col("node_id")))
        .alias("node_changes"),
        F.count_if(F.col("prev_node") == F.col("node_id")).alias("repeated_stays"))


def overdraft_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a customer's balance was below zero at the end of the day.

    A period ends on the customer's next day with a balance of zero or more,
    and is open (NULL end and length) if there is none.
    Columns: customer_id bigint, start_date date, end_date date, days int, lowest_balance bigint.
    """
    by_day = Window.partitionBy("customer_id").orderBy("txn_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    days = (transactions(spark, data_dir).select("customer_id", "txn_date", signed_amount().alias("signed"))
            .where(F.col("signed").isNotNull())
            .groupBy("customer_id", "txn_date").agg(F.sum("signed").alias("net"))
            .withColumn("balance", F.sum("net").over(so_far)).withColumn("below", F.col("balance") < 0))
    begins = F.col("below") & ~F.lag("below", 1, False).over(by_day)
    periods = (days.withColumn("begins", begins)
               .withColumn("period", F.count_if("begins").over(so_far)).where(F.col("period") > 0)
               .groupBy("customer_id", "period")
               .agg(F.min("txn_date").alias("start_date"),
                    F.min(F.when(~F.col("below"), F.col("txn_date"))).alias("end_date"),
                    F.min("balance").alias("lowest_balance")))
    return periods.select("customer_id", "start_date", "end_date",
                          F.datediff("end_date", "start_date").alias("days"), "lowest_balance")


def node_storage_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage that each node must provide per month, one unit per unit of its customers' positive balances.

    A customer's need lasts from a day with transactions to the next one and moves with
    the customer between nodes; without an allocation it falls on the NULL node.  Only changes are
    summed: a need is added to its node when it begins and taken off when it ends, so
    no row is made for a customer's quiet days.
    Columns: region_id int, node_id int, month_start date, peak_need bigint, peak_day date,
    avg_need double.
    """
    by_day = Window.partitionBy("customer_id").orderBy("txn_date")
    counted = (transactions(spark, data_dir).select("customer_id", "txn_date", signed_amount().alias("signed"))
               .where(F.col("signed").isNotNull()))
    ends = counted.agg(month_start(F.min("txn_date")), F.date_add(F.last_day(F.max("txn_date")), 1)).first()
    first, after = (F.lit(day).cast("date") for day in ends)
    balances = (counted.groupBy("customer_id", "txn_date").agg(F.sum("signed").alias("net"))
                .withColumn("need", F.sum("net").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("next_day", F.lead("txn_date").over(by_day)).where(F.col("need") > 0)
                .select("customer_id", "need", F.col("txn_date").alias("since"), F.coalesce("next_day", after).alias("until")))
    # An allocation's start is unique for its customer, so these lists are no longer than the calendar.
    held = (allocations(spark, data_dir).groupBy("customer_id")
            .agg(F.collect_list(F.struct("start_date", "end_date", "region_id", "node_id")).alias("held")))
    moves = F.flatten(F.transform("held", lambda a: F.array(a["start_date"], F.date_add(a["end_date"], 1))))
    inside = F.filter(F.coalesce(moves, F.array().cast("array<date>")), lambda d: (d > F.col("since")) & (d < F.col("until")))
    pieces = (balances.join(held, "customer_id", "left")
              .withColumn("cuts", F.array_sort(F.array_distinct(F.concat(F.array("since", "until"), inside))))
              .withColumn("piece", F.explode(F.arrays_zip(F.slice("cuts", F.lit(1), F.size("cuts") - 1).alias("start"),
                                                          F.slice("cuts", F.lit(2), F.size("cuts") - 1).alias("stop"))))
              .withColumn("node", F.array_max(F.filter("held", lambda a: F.col("piece.start").between(a["start_date"], a["end_date"])))))
    edges = F.explode(F.array(F.struct(F.col("piece.start").alias("day"), F.col("need").alias("change")),
                              F.struct(F.col("piece.stop").alias("day"), (-F.col("need")).alias("change"))))
    node = ["region_id", "node_id"]
    changed = pin(pieces.select("node.region_id", "node.node_id", edges.alias("edge"))
                  .groupBy(*node, "edge.day").agg(F.sum("edge.change").alias("change")), "node_storage_changes")
    # Every node also has a row for the first day of each month, so that no total runs on into the next.
    month_starts = F.explode(F.sequence(first, F.date_sub(after, 1), F.expr("interval 1 month")))
    firsts = changed.select(*node).distinct().select(*node, month_starts.alias("day"), F.lit(0).alias("change"))
    days = Window.partitionBy(*node).orderBy("day")
    totals = (changed.unionByName(firsts).groupBy(*node, "day").agg(F.sum("change").alias("change"))
              .withColumn("total", F.sum("change").over(days)).withColumn("days", F.datediff(F.lead("day").over(days), "day"))
              .withColumn("month_start", month_start("day")).withColumn("month_days", F.dayofmonth(F.last_day("day")))
              .withColumn("days", F.coalesce("days", F.col("month_days") - F.dayofmonth("day") + 1)))
    return (totals.groupBy(*node, "month_start", "month_days")
            .agg(F.max("total").alias("peak_need"), F.max_by("day", F.struct("total", -F.unix_date("day"))).alias("peak_day"),
                 F.sum(F.col("total") * F.col("days")).alias("unit_days"))
            .where(F.col("peak_need") > 0)
            .select(*node, "month_start", "peak_need", "peak_day", (F.col("unit_days") / F.col("month_days")).alias("avg_need")))
