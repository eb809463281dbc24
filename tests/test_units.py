"""Unit tests on rows built here (made up for the tests): expressions, operators, rule-heavy jobs."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bizlens.functions import (leading_decimal, leading_integer, make_month_date,
                               parse_day_month_short_year, parse_int_list, sunday_week)
from bizlens.operators import exact_percentiles, top_with_ties, zip_lists
from bizlens.plans import banking, clickstream, loyalty, merchandising, subscriptions
from bizlens.sources import SCHEMAS
from helpers import assert_same_rows, spark_rows


def test_parse_int_list(spark):
    rows = [(" 5 ",), ("2, 6",), ("4,11",), ("null",), ("NULL",), ("",), (None,), ("x, 3",),
            ("4,,11",), ("9 , 1 , 9",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(parse_int_list("s")).collect()]
    assert got == [[5], [2, 6], [4, 11], [], [], [], [], [3], [4, 11], [9, 1, 9]]


def test_units_parse(spark):
    rows = [("20km",), (" 13.4 km ",), ("7.5KM",), ("23.4",), ("null",), ("abc",), (None,),
            ("",), ("25mins",), ("15 minute",)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(leading_decimal("s").alias("d"), leading_integer("s").alias("i")).collect()
    assert [r.d for r in got] == [Decimal("20.00"), Decimal("13.40"), Decimal("7.50"),
                                  Decimal("23.40"), None, None, None, None, Decimal("25.00"),
                                  Decimal("15.00")]
    assert [r.i for r in got] == [20, 13, 7, 23, None, None, None, None, 25, 15]


def test_sunday_weeks_and_dates(spark):
    rows = [("17/6/24", 2024, 6), ("1/1/24", 2024, 13), ("7/1/24", None, 1), ("31/2/22", 2022, 2),
            ("x", 2024, 0), ("7/3/22", 2025, 8)]
    df = spark.createDataFrame(rows, "s string, y int, m int")
    out = df.select(parse_day_month_short_year("s").alias("d"),
                    make_month_date("y", "m").alias("mm")).select(
        "d", sunday_week("d").alias("w"), "mm").collect()
    assert [r.d for r in out] == [dt.date(2024, 6, 17), dt.date(2024, 1, 1), dt.date(2024, 1, 7),
                                  None, None, dt.date(2022, 3, 7)]
    # 2024-01-01 is a Monday (week 0) and the first Sunday opens week 1; 2022 starts on a
    # Saturday, so 2022-03-07 is already week 10.
    assert [r.w for r in out] == [24, 0, 1, None, None, 10]
    assert [r.mm for r in out] == [dt.date(2024, 6, 1), None, None, dt.date(2022, 2, 1), None,
                                   dt.date(2025, 8, 1)]


@pytest.mark.parametrize("dense", [False, True])
@pytest.mark.parametrize("ascending", [False, True])
def test_top_with_ties_matches_brute_force(spark, dense, ascending):
    rng = random.Random(11)
    rows = [(rng.randint(0, 3), rng.choice([None, *range(8)])) for _ in range(300)]
    df = spark.createDataFrame(rows, "g int, v int")

    def brute(vals, k):
        vals = [v for v in vals if v is not None]
        keyed = sorted(set(vals)) if dense else sorted(vals)
        if not ascending:
            keyed = keyed[::-1]
        if not keyed:
            return []
        edge = keyed[min(k, len(keyed)) - 1]
        return sorted(v for v in vals if (v <= edge if ascending else v >= edge))

    for k in (1, 3):
        got = sorted(r.v for r in top_with_ties(df, "v", k, dense=dense, ascending=ascending)
                     .collect())
        assert got == brute([v for _, v in rows], k)
        per_group = top_with_ties(df, "v", k, partition_by=["g"], dense=dense,
                                  ascending=ascending).collect()
        for g in range(4):
            assert sorted(r.v for r in per_group if r.g == g) == brute(
                [v for gg, v in rows if gg == g], k)


def _brute_percentile(vals, percent):
    vals = sorted(v for v in vals if v is not None)
    for i, v in enumerate(vals, start=1):
        if i * 100 >= percent * len(vals):
            return v
    return None


def test_exact_percentiles_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 2), rng.choice([None, *range(40)])) for _ in range(500)]
    df = spark.createDataFrame(rows, "g int, v int")
    percents = {"p25": 25, "p50": 50, "p80": 80, "p95": 95}
    whole = exact_percentiles(df, "v", percents, range_partitions=7).first()
    for name, p in percents.items():
        assert whole[name] == _brute_percentile([v for _, v in rows], p)
    for r in exact_percentiles(df, "v", percents, group_by=["g"]).collect():
        for name, p in percents.items():
            assert r[name] == _brute_percentile([v for g, v in rows if g == r.g], p)


def test_zip_lists_is_not_a_cross_product(spark):
    rows = [(1, [1, 2, 3], [9]), (2, [], []), (3, [4], [5, 6]), (4, [7, 7], [])]
    df = spark.createDataFrame(rows, "id int, a array<int>, b array<int>")
    got = sorted(tuple(r) for r in zip_lists(df, "a", "b", "x", "y").select(
        "id", "pos", "x", "y").collect())
    assert got == [(1, 1, 1, 9), (1, 2, 2, None), (1, 3, 3, None), (2, 1, None, None),
                   (3, 1, 4, 5), (3, 2, None, 6), (4, 1, 7, None), (4, 2, 7, None)]


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_billing_rules(spark, scratch_dir):
    folder = f"{scratch_dir}/{uuid.uuid4().hex}"
    d = dt.date
    log = [
        # basic monthly from the 7th of February, every month to December.
        (1, 0, d(2024, 1, 31)), (1, 1, d(2024, 2, 7)),
        # pro monthly from 31 January, then pro annual from 15 May: the switch waits for 31 May.
        (2, 0, d(2024, 1, 24)), (2, 2, d(2024, 1, 31)), (2, 3, d(2024, 5, 15)),
        # basic from 7 June, annual from 21 October with the basic price credited.
        (3, 0, d(2024, 5, 31)), (3, 1, d(2024, 6, 7)), (3, 3, d(2024, 10, 21)),
        # basic from 10 March, churned on 1 May: two payments.
        (4, 0, d(2024, 3, 3)), (4, 1, d(2024, 3, 10)), (4, 4, d(2024, 5, 1)),
        # basic from 15 January, pro monthly from 20 March at once, first payment credited.
        (5, 0, d(2024, 1, 8)), (5, 1, d(2024, 1, 15)), (5, 2, d(2024, 3, 20)),
        # repeated row and a row without a plan change nothing; trial then churn pays nothing.
        (6, 0, d(2024, 4, 1)), (6, 0, d(2024, 4, 1)), (6, None, d(2024, 4, 2)),
        (6, 4, d(2024, 4, 8)),
    ]
    _write(spark, folder, "subscriptions", log)
    got = [(r.customer_id, r.payment_date, r.plan_id, r.amount, r.payment_no)
           for r in subscriptions.billing_schedule(spark, folder).collect()]
    want = []

    def monthly(cust, plan, amount, dates, first_amount=None):
        for i, day in enumerate(dates):
            want.append((cust, day, plan, Decimal(first_amount if i == 0 and first_amount
                                                  else amount)))

    monthly(1, 1, "9.90", [d(2024, m, 7) for m in range(2, 13)])
    monthly(2, 2, "19.90", [d(2024, 1, 31), d(2024, 2, 29), d(2024, 3, 31), d(2024, 4, 30)])
    monthly(2, 3, "199.00", [d(2024, 5, 31)])
    monthly(3, 1, "9.90", [d(2024, m, 7) for m in range(6, 11)])
    monthly(3, 3, "199.00", [d(2024, 10, 21)], first_amount="189.10")
    monthly(4, 1, "9.90", [d(2024, 3, 10), d(2024, 4, 10)])
    monthly(5, 1, "9.90", [d(2024, 1, 15), d(2024, 2, 15), d(2024, 3, 15)])
    monthly(5, 2, "19.90", [d(2024, m, 20) for m in range(3, 13)], first_amount="10.00")
    numbered = []
    for cust, rows in itertools.groupby(sorted(want), key=lambda r: r[0]):
        numbered += [(*r, i) for i, r in enumerate(rows, start=1)]
    assert sorted(got) == numbered


def test_paid_periods_ignore_churn(spark, scratch_dir):
    folder = f"{scratch_dir}/{uuid.uuid4().hex}"
    d = dt.date
    _write(spark, folder, "subscriptions", [
        (1, 0, d(2024, 1, 1)), (1, 1, d(2024, 1, 8)), (1, 4, d(2024, 3, 1)),
        (1, 2, d(2024, 6, 1)), (2, 0, d(2024, 12, 1)), (2, 3, d(2024, 12, 8))])
    got = sorted((r.customer_id, r.plan_id, r.start_date, r.cutoff_date)
                 for r in subscriptions.paid_periods(spark, folder).collect())
    assert got == [(1, 1, d(2024, 1, 8), d(2024, 6, 1)), (1, 2, d(2024, 6, 1), d(2024, 12, 31)),
                   (2, 3, d(2024, 12, 8), d(2024, 12, 31))]


def _rank_ok(value, values, percent, tolerance):
    """True when ``value`` is one of ``values`` at a rank within tolerance of the exact rank."""
    values = sorted(values)
    n = len(values)
    exact_rank = next(i for i, _ in enumerate(values, start=1) if i * 100 >= percent * n)
    ranks = [i for i, v in enumerate(values, start=1) if v == value]
    return bool(ranks) and min(abs(r - exact_rank) for r in ranks) <= max(1, tolerance * n)


def test_approx_allocation_percentiles(spark, data_root):
    data = f"{data_root}/sf0.01"
    approx = {r.region_id: r for r in
              banking.approx_allocation_duration_percentiles(spark, data).collect()}
    days = banking.allocation_days(banking.allocations(spark, data)).where("NOT is_open")
    by_region = {}
    for r in days.collect():
        by_region.setdefault(r.region_id, []).append(r.days)
    assert set(approx) == set(by_region)
    for region, vals in by_region.items():
        assert approx[region].closed == len(vals)
        for name, p in banking.ALLOCATION_PERCENTS.items():
            assert _rank_ok(approx[region][name], vals, p, 0.01)


def test_approx_revenue_quartiles(spark, data_root):
    data = f"{data_root}/sf0.01"
    approx = merchandising.approx_transaction_revenue_quartiles(spark, data).first()
    revenues = [r.revenue for r in merchandising.transactions(spark, data).collect()
                if r.revenue is not None]
    assert approx.transactions == len(merchandising.transactions(spark, data).collect())
    for name, p in merchandising.REVENUE_QUARTILES.items():
        assert _rank_ok(approx[name], revenues, p, 0.01)


def test_approx_daily_visitors(spark, data_root):
    data = f"{data_root}/sf0.01"
    approx = {r.day: r for r in clickstream.approx_daily_visitors(spark, data).collect()}
    ev = spark.read.parquet(f"{data}/web_events.parquet")
    exact = {r.day: r for r in ev.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count_distinct("cookie_id").alias("cookies"),
        F.count_distinct("visit_id").alias("visits")).collect()}
    assert set(approx) == set(exact)
    for day, r in exact.items():
        assert abs(approx[day].cookies - r.cookies) <= 0.05 * r.cookies
        assert abs(approx[day].visits - r.visits) <= 0.05 * r.visits


def test_brand_triples_match_brute_force(spark, data_root):
    data = f"{data_root}/sf0.001"
    lines = spark.read.parquet(f"{data}/lineitem.parquet").select("l_orderkey", "l_partkey")
    brands = spark.read.parquet(f"{data}/part.parquet").select("p_partkey", "p_brand")
    pairs = (lines.join(brands, lines.l_partkey == brands.p_partkey)
             .where("p_brand IS NOT NULL").select("l_orderkey", "p_brand").distinct().collect())
    baskets = {}
    for r in pairs:
        baskets.setdefault(r.l_orderkey, set()).add(r.p_brand)
    counts = {}
    for items in baskets.values():
        for t in itertools.combinations(sorted(items), 3):
            counts[t] = counts.get(t, 0) + 1
    best = max(counts.values())
    want = [(*t, c) for t, c in counts.items() if c == best]
    got = spark_rows(merchandising.top_product_combinations(spark, data))
    assert_same_rows(got, [tuple(float(x) if isinstance(x, int) else x for x in w) for w in want],
                     "brand triples")


@pytest.mark.parametrize("size,exact", [(2, False), (2, True), (4, False)])
def test_product_sets_of_other_sizes(spark, tmp_path, size, exact):
    rng = random.Random(size)
    bought = {t: rng.sample(range(7), rng.randint(1, 5)) for t in range(200)}
    for name, rows in {"part": [(i, "n", f"b{i}", "t", 1, 1.0) for i in range(7)],
                       "lineitem": [(t, i, 1, 1, 1.0, 1.0, 0.0, 0.0, "N", "O", None)
                                    for t, items in bought.items() for i in items]}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    counts = {}
    for items in bought.values():
        if not exact or len(items) == size:
            for t in itertools.combinations(sorted(items), size):
                counts[t] = counts.get(t, 0) + 1
    want = {(*(f"b{i}" for i in t), n) for t, n in counts.items() if n == max(counts.values())}
    got = merchandising.top_product_combinations(spark, str(tmp_path), size, exact).collect()
    assert {tuple(r) for r in got} == want


def test_membership_and_promotion_days(spark, tmp_path):
    """Customer 1 joins on the third day, 1998-01-05; its product 2 was bought twice that day."""
    def day(d):
        return dt.datetime(1998, 1, d, 12)

    days = {1: (1, 1), 2: (1, 3), 3: (1, 5), 4: (1, 11), 5: (1, 12), 6: (3, 1), 7: (3, 2), 8: (3, 4), 9: (2, 2)}
    tables = {
        "customer": [(c, "c", 1, 0.0, "s") for c in (1, 2, 3)],
        "part": [(1, "one", "b", "PLAIN", 1, 1.0), (2, "two", "b", "PLAIN", 1, 10.0)],
        "orders": [(o, c, "O", 1.0, day(d), "p") for o, (c, d) in days.items()],
        "lineitem": [(o, p, 1, 1, 1.0, 1.0, 0.0, 0.0, "N", "O", None)
                     for o, p in [(1, 1), (2, 1), (2, 2), (3, 2), (3, 2), (4, 1), (5, 1), (6, 1), (7, 1), (8, 1), (9, 1)]],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    data = str(tmp_path)
    joined = dt.date(1998, 1, 5)
    assert [tuple(r)[:4] for r in loyalty.first_items_after_joining(spark, data).collect()] == [(1, joined, joined, 2)]
    assert {r.product_id for r in loyalty.last_items_before_joining(spark, data).collect()} == {1, 2}
    assert [tuple(r) for r in loyalty.spend_before_joining(spark, data).collect()] == [(1, 3, Decimal("12.00"))]
    # Before joining 10 a unit (12 units), days 0 to 6 double (21 units), day 7 single again.
    assert [tuple(r) for r in loyalty.promo_points(spark, data).collect()] == [(1, Decimal("550.00"))]
    ranks = sorted((r.order_date.day, r.ranking) for r in loyalty.member_sales_ranking(spark, data).collect() if r.member == "Y")
    assert ranks == [(5, 1), (5, 1), (11, 2), (12, 3)]
