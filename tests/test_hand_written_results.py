"""Jobs on a few rows each, with results worked out by hand (all ids, names and times are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from decimal import Decimal

import pytest
from bizlens.operators.intervals import interval_bins, match_latest_interval
from bizlens.plans import banking, clickstream, delivery, loyalty, merchandising, retail, subscriptions
from bizlens.sources import SCHEMAS

D, T = dt.date, dt.datetime


@pytest.fixture()
def tables(spark, scratch_dir):
    """Write tables from rows; returns their folder."""
    def write(**rows):
        folder = f"{scratch_dir}/{uuid.uuid4().hex}"
        for name, values in rows.items():
            spark.createDataFrame(values, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        return folder
    return write


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def spark_rounded(df):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows(df)]


def test_dispatches_without_a_runner_have_means(spark, tables):
    ordered = T(2025, 5, 1, 12, 0)
    folder = tables(
        customer_orders=[(1, 9, 1, None, None, ordered), (1, 9, 2, None, None, ordered), (2, 9, 1, None, None, ordered), (3, 9, 1, None, None, ordered)],
        runner_orders=[(1, None, "2025-05-01 12:10:00", "10km", "30 minutes", None), (2, 5, "2025-05-01 12:20:00", "5", "15", ""),
                       (3, 5, None, None, None, "Customer Cancellation"), (4, 5, "2025-05-01 12:59:00", "9km", "9", None)])
    # Order 4 has no lines: it counts as delivered, but has no wait or speed.
    assert rows(delivery.runner_performance(spark, folder)) == [(5, 3, 2, 200 / 3, 20.0, 20.0), (None, 1, 1, 100.0, 10.0, 20.0)]
    assert rows(delivery.delivery_duration_spread_by_runner(spark, folder)) == [(5, 15, 9, 6), (None, 30, 30, 0)]
    assert delivery.delivery_overview(spark, folder).first().duration_range_min == 15


def test_peaks_of_deliveries_under_way(spark, tables):
    def order(number, runner, pickup, minutes, cancelled=None):
        return number, runner, f"2025-05-{pickup}:00", "1km", str(minutes), cancelled

    folder = tables(runner_orders=[
        order(1, 7, "01 10:00", 30), order(2, 7, "01 10:30", 200), order(3, 8, "01 12:10", 10), order(4, 9, "01 12:20", 5),  # ends are not under way
        order(5, 7, "01 23:50", 60), order(6, 8, "01 23:55", 20), order(7, 8, "02 09:00", 10), order(8, 8, "03 00:30", 10), order(9, 1, "03 00:30", 9, "gone")])
    assert rows(delivery.daily_peak_deliveries(spark, folder)) == [
        (D(2025, 5, 1), 6, 2, T(2025, 5, 1, 12, 10), 2), (D(2025, 5, 2), 1, 2, T(2025, 5, 2), 2), (D(2025, 5, 3), 1, 1, T(2025, 5, 3, 0, 30), 1)]


def test_a_missing_user_is_no_user(spark, tables):
    folder = tables(web_users=[(1, "a", None), (1, "b", None), (None, "c", None)])
    assert rows(clickstream.user_cookie_stats(spark, folder)) == [(1, 3, 3.0)]


def test_page_steps_do_not_depend_on_where_a_visit_is_cut(spark):
    visits = {"a": [(i, i * i % 7) for i in range(1, 60)], "b": [(3, 1)], "c": [(1, 4), (25, 5), (26, 4), (90, 5)]}
    views = spark.createDataFrame([(v, s, p) for v, seen in visits.items() for s, p in seen], "visit_id string, sequence_number int, page_id int")
    want = Counter()
    for seen in visits.values():
        pages = [p for _, p in seen] + [None]
        want.update(zip(pages, pages[1:]))
    for stretch in (1, 2, 10, 1000):
        assert Counter(tuple(r) for r in clickstream.page_steps(views, stretch).collect()) == want


def test_long_intervals_take_few_bins_and_match_every_day(spark):
    intervals = [("open", T(2024, 3, 1), T(9999, 12, 31)), ("week", T(2025, 1, 5), T(2025, 1, 11, 23, 59)), ("day", T(2025, 1, 7, 6), T(2025, 1, 7, 7)),
                 ("old", T(1960, 1, 1), T(1969, 12, 31)), ("never", T(2025, 2, 2), T(2025, 2, 1)), (None, T(2025, 1, 5), T(2025, 1, 6))]
    table = spark.createDataFrame(intervals, "name string, s timestamp_ntz, e timestamp_ntz")
    bins = Counter(r.name for r in interval_bins(table, "s", "e").collect())
    assert max(bins.values()) <= 3 and "never" not in bins
    times = [T(y, m, d, h) for y, m in ((1960, 1), (1968, 5), (1970, 1), (2024, 2), (2024, 3), (2025, 1), (2026, 7), (9999, 12)) for d in range(1, 29) for h in (0, 6, 23)]
    points = spark.createDataFrame([(t,) for t in [*times, None]], "t timestamp_ntz")

    def latest(t):
        holding = [(s, n is not None, n) for n, s, e in intervals if t and s <= t <= e]
        first = max((s for s, _, _ in holding), default=None)
        return min((n for s, known, n in holding if s == first and known), default=None)

    got = {r.t: r.name for r in match_latest_interval(points, table, "t", "s", "e", ["name"]).collect()}
    assert got == {t: latest(t) for t in [*times, None]}
    assert {r.name for r in match_latest_interval(points, table.limit(0), "t", "s", "e", ["name"]).collect()} == {None}


def test_overdrafts(spark, tables):
    folder = tables(customer_transactions=[
        (1, D(2025, 1, 1), "deposit", 10), (1, D(2025, 1, 3), "purchase", 30), (1, D(2025, 1, 3), "deposit", 5), (1, D(2025, 1, 4), " Withdrawal", 5),
        (1, D(2025, 1, 9), "deposit", 20), (1, D(2025, 2, 1), "purchase", 1), (2, D(2025, 1, 1), "purchase", 1), (2, D(2025, 1, 1), "deposit", 1),
        (1, D(2025, 1, 2), None, 99)])
    assert rows(banking.overdraft_periods(spark, folder)) == [(1, D(2025, 1, 3), D(2025, 1, 9), 6, -20), (1, D(2025, 2, 1), None, None, -1)]


def test_nodes_of_all_regions_count_together(spark, tables):
    allocation = (1, 2, 3, D(2025, 1, 1), D(2025, 1, 5))
    folder = tables(customer_nodes=[allocation, allocation, (1, 2, 3, D(2025, 1, 6), D(9999, 12, 31)), (2, 1, 3, D(2025, 1, 1), D(9999, 12, 31))])
    assert rows(banking.node_network_totals(spark, folder)) == [(1, 2, 3)]


def test_retention_of_trial_customers(spark, tables):
    folder = tables(subscriptions=[
        (1, 0, D(2024, 1, 31)), (1, 1, D(2024, 2, 7)), (1, 4, D(2024, 3, 31)),  # paying on 29 February, gone on 31 March
        (2, 0, D(2024, 1, 10)), (2, 4, D(2024, 1, 17)), (3, 0, D(2024, 4, 5))])
    assert rows(subscriptions.trial_cohort_retention(spark, folder)) == [(D(2024, 1, 1), 1, 2, 1, 50.0), (D(2024, 1, 1), 2, 2, 0, 0.0)]


def test_revenue_of_new_returning_and_lost_subscribers(spark, tables):
    folder = tables(subscriptions=[
        (1, 0, D(2024, 1, 25)), (1, 1, D(2024, 2, 1)), (1, 2, D(2024, 3, 5)), (1, 4, D(2024, 3, 31)), (1, 1, D(2024, 5, 31)),
        (2, 2, D(2024, 1, 31)), (2, 1, D(2024, 5, 1)), (3, None, D(2024, 9, 1))])
    got = spark_rounded(subscriptions.recurring_revenue_movements(spark, folder))
    assert got == [  # opening, new, returning, expansion, contraction, churned, closing, paying
        (D(2024, 1, 1), 0.0, 19.9, 0.0, 0.0, 0.0, 0.0, 19.9, 1), (D(2024, 2, 1), 19.9, 9.9, 0.0, 0.0, 0.0, 0.0, 29.8, 2),
        (D(2024, 3, 1), 29.8, 0.0, 0.0, 0.0, 0.0, 9.9, 19.9, 1), (D(2024, 4, 1), 19.9, 0.0, 0.0, 0.0, 0.0, 0.0, 19.9, 1),
        (D(2024, 5, 1), 19.9, 0.0, 9.9, 0.0, 10.0, 0.0, 19.8, 2)]


def test_recipes_as_lists(spark, tables):
    folder = tables(pizza_recipes=[(1, "Verde", 2), (1, "Verde", 1), (1, "Verde", 1), (1, "Verde", 77), (2, "Plain", None)],
                    pizza_toppings=[(1, "basil"), (2, "Artichoke"), (3, None)])
    assert rows(delivery.standard_ingredients(spark, folder)) == [(1, "Verde", "Artichoke, basil"), (2, "Plain", None)]


def test_brand_sets_and_totals(spark, tables):
    brands = {1: "A", 2: "B", 3: "C", 4: "rare"}
    baskets = [[1, 2, 3], [1, 2], [1, 2, 4], [1, 1], [3]]
    folder = tables(part=[(k, f"p{k}", b, None, 1, 2.5) for k, b in brands.items()],
                    lineitem=[(o, p, 1, n, 2.0, 0.0, 0.1, 0.0, "N", "O", None) for o, basket in enumerate(baskets) for n, p in enumerate(basket)])
    got = {r.brands: (r.txns, r.whole_baskets) for r in merchandising.frequent_brand_sets(spark, folder, one_in=3).collect()}
    # The basket with the rare brand counts for its frequent ones, but not as a whole.
    assert got == {"A": (4, 1), "B": (3, 0), "C": (2, 1), "A , B": (3, 1)}
    assert rows(merchandising.sales_totals(spark, folder)) == [(22, Decimal("55.00"), Decimal("5.5000"))]


def test_member_days_and_points(spark, tables):
    days = [D(1998, 1, 1), D(1998, 1, 2), D(1998, 1, 10), D(1998, 1, 30)]
    orders = [(c * 10 + i, c, "O", 0.0, T(d.year, d.month, d.day), "1") for c in (1, 3) for i, d in enumerate(days)] + [(99, 2, "O", 0.0, T(1998, 1, 1), "1")]
    folder = tables(
        customer=[(c, "x", 1, 0.0, "s") for c in (1, 2, 3)], part=[(1, "pen", "A", "PROMO", 1, 2.0), (2, "ink", "A", "STD", 1, 3.0)], orders=orders,
        lineitem=[(o[0], p, 1, n, 1.0, 0.0, 0.0, 0.0, "N", "O", None) for o in orders for n, p in enumerate([1, 2, 2, 404])])
    joined = D(1998, 1, 10)
    assert rows(loyalty.first_items_after_joining(spark, folder)) == [(1, joined, joined, 1, "pen"), (1, joined, joined, 2, "ink")]
    assert rows(loyalty.last_items_before_joining(spark, folder)) == [(1, joined, D(1998, 1, 2), 1, "pen"), (1, joined, D(1998, 1, 2), 2, "ink")]
    assert rows(loyalty.spend_before_joining(spark, folder)) == [(1, 6, Decimal("16.00"))]
    # 100 a day, as only the pen counts double; 160 on the day of joining.
    assert rows(loyalty.promo_points(spark, folder)) == [(1, Decimal("460.00"))]
    ranked = Counter((r.customer_id, r.order_date, r.member, r.ranking) for r in loyalty.member_sales_ranking(spark, folder).collect())
    assert ranked == Counter({(1, days[0], "N", None): 3, (1, days[1], "N", None): 3, (1, days[2], "Y", 1): 3, (1, days[3], "Y", 2): 3,
                              **{(3, d, "N", None): 3 for d in days}, (2, days[0], "N", None): 3})


def test_purchases_go_to_the_last_click_on_any_device(spark, tables):
    def event(visit, cookie, number, kind, *at):
        return visit, cookie, 1, kind, number, T(2025, *at)

    folder = tables(
        web_users=[(1, "phone", None), (1, "laptop", None), (2, "tablet", None)],
        campaign_identifier=[(1, "1-2", "Spring", T(2025, 3, 1), T(2025, 3, 31)), (2, "3", "Long", T(2025, 1, 1), T(2025, 3, 20))],
        web_events=[
            event("a", "phone", 1, 5, 3, 5, 10), event("b", "laptop", 1, 1, 3, 7, 9), event("b", "laptop", 2, 3, 3, 7, 10),  # two days later, on another device
            event("c", "laptop", 1, 5, 4, 2, 8), event("c", "laptop", 2, 3, 4, 2, 8), event("c", "laptop", 3, 5, 4, 2, 9),  # a click at that very time, no campaign
            event("d", "tablet", 1, 3, 3, 5, 11), event("d", "tablet", 2, 5, 3, 5, 12),  # clicked only afterwards
            event("e", "unknown", 1, 5, 2, 1, 0), event("f", "unknown", 1, 3, 2, 1, 6), event("f", "unknown", 2, 3, 2, 1, 7)])
    assert rows(clickstream.ad_click_attribution(spark, folder)) == [
        (False, None, 1, 25.0, None), (True, "Long", 1, 25.0, 6.0), (True, "Spring", 1, 25.0, 48.0), (True, None, 1, 25.0, 0.0)]


def test_storage_follows_balances_and_nodes(spark, tables):
    folder = tables(
        customer_transactions=[(1, D(2025, 1, 30), "deposit", 100), (1, D(2025, 2, 10), "purchase", 150), (1, D(2025, 2, 20), " Deposit", 80),
                               (2, D(2025, 1, 31), "deposit", 7), (2, D(2025, 2, 1), "refund", 9)],
        # The second allocation lies within the first, which holds the customer again afterwards.
        customer_nodes=[(1, 3, 1, D(2025, 1, 1), D(9999, 12, 31)), (1, 3, 2, D(2025, 2, 3), D(2025, 2, 4)), (1, 3, 2, D(2025, 2, 3), D(2025, 2, 4))])
    assert spark_rounded(banking.node_storage_need(spark, folder)) == [
        (3, 1, D(2025, 1, 1), 100, D(2025, 1, 30), round(200 / 31, 6)),
        (3, 1, D(2025, 2, 1), 100, D(2025, 2, 1), round((700 + 9 * 30) / 28, 6)),
        (3, 2, D(2025, 2, 1), 100, D(2025, 2, 3), round(200 / 28, 6)),
        (None, None, D(2025, 1, 1), 7, D(2025, 1, 31), round(7 / 31, 6)), (None, None, D(2025, 2, 1), 7, D(2025, 2, 1), 7.0)]


def test_empty_tables_give_no_rows(spark, tables):
    names = ["web_events", "web_users", "campaign_identifier", "customer_transactions", "customer_nodes", "subscriptions", "weekly_sales"]
    folder = tables(**{name: [] for name in names})
    for job in (clickstream.ad_click_attribution, banking.node_storage_need, subscriptions.churn_risk, retail.next_season_sales_forecast):
        assert job(spark, folder).count() == 0, job.__name__
