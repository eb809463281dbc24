"""Business rules on rows built here (all ids, names and times are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import uuid


from bizlens.functions import pct, whole_minutes_between
from bizlens.plans import banking, delivery
from bizlens.sources import SCHEMAS


def _folder(scratch_dir: str) -> str:
    return f"{scratch_dir}/{uuid.uuid4().hex}"


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_minutes_count_whole_hours_and_percent_of_zero_is_null(spark):
    t = dt.datetime
    df = spark.createDataFrame([(t(2025, 1, 1, 23, 50), t(2025, 1, 2, 0, 55, 59), 1, 0)],
                               "a timestamp_ntz, b timestamp_ntz, n int, z int")
    r = df.select(whole_minutes_between("a", "b").alias("m"), pct("n", "z").alias("p")).first()
    assert r.m == 65 and r.p is None


def test_ingredient_lists_and_labels(spark, scratch_dir):
    folder = _folder(scratch_dir)
    t = dt.datetime(2025, 3, 1, 12, 0)
    _write(spark, folder, "customer_orders", [
        # Cheese excluded and added back counts once; Bacon is doubled.
        (1, 7, 1, "4", "4, 1", t),
        # Unknown topping ids are ignored; a repeated extra counts once.
        (2, 7, 2, " 99 ", "6,6", t),
        # Unknown product: no list, no label.
        (3, 7, 9, None, None, t),
        # Everything placeholder: plain product.
        (4, 7, 3, "null", "", t),
    ])
    got = {r.order_id: r.ingredients for r in delivery.line_ingredients(spark, folder).collect()}
    assert got[1] == ("Meatlovers: 2xBacon, BBQ Sauce, Beef, Cheese, Chicken, Mushrooms, "
                      "Pepperoni, Salami")
    assert got[2] == "Vegetarian: Cheese, 2xMushrooms, Onions, Peppers, Tomato Sauce, Tomatoes"
    assert got[3] is None
    assert got[4].startswith("Supreme: Bacon, BBQ Sauce, Beef, Cheese")
    labels = {r.order_id: r.label for r in delivery.order_line_labels(spark, folder).collect()}
    assert labels == {1: "Meatlovers - Exclude Cheese - Extra Bacon, Cheese",
                      2: "Vegetarian - Extra Mushrooms", 3: None, 4: "Supreme"}


def test_balance_growth_uses_month_order_and_absolute_first(spark, scratch_dir):
    folder = _folder(scratch_dir)
    d = dt.date
    _write(spark, folder, "customer_transactions", [
        # First balance -100, last -50: growth +50 %, qualifies.
        (1, d(2025, 1, 5), "purchase", 100), (1, d(2025, 3, 2), "deposit", 50),
        # First balance 0: never qualifies.
        (2, d(2025, 1, 5), "deposit", 10), (2, d(2025, 1, 6), "withdrawal", 10),
        (2, d(2025, 2, 1), "deposit", 500),
        # 100 then 104: 4 % is below the 5 % threshold.
        (3, d(2025, 2, 1), " Deposit", 100), (3, d(2025, 4, 1), "DEPOSIT ", 4),
        # Unknown type and missing amount are ignored.
        (3, d(2025, 4, 2), "refund", 7), (3, d(2025, 4, 3), "deposit", None),
    ])
    r = banking.balance_growth_share(spark, folder).first()
    assert (r.customers, r.qualifying) == (3, 1)


def test_ratios_round_once(spark):
    from bizlens.functions import round_half_up_ratio

    rows = [(100, 20_001, "0.00"), (1_000_150, 20_001, "50.00"), (1, 200, "0.01"), (-1, 200, "-0.01"),
            (7, 3, "2.33"), (5, 0, None), (None, 3, None)]
    df = spark.createDataFrame([(n, d) for n, d, _ in rows], "n long, d long")
    got = [r[0] for r in df.select(round_half_up_ratio("n", "d")).collect()]
    assert [None if g is None else str(g) for g in got] == [w for _, _, w in rows]


def test_written_panel_holds_no_sparse_interest(spark, data_root, scratch_dir):
    from bizlens.plans import interests

    path = f"{scratch_dir}/dense"
    report = interests.drop_sparse_interests(spark, f"{data_root}/sf0.001", path=path)
    panel = spark.read.parquet(path)
    assert panel.groupBy("interest_id").agg({"month_date": "count"}).where("`count(month_date)` < 6").count() == 0
    assert panel.count() == sum(r.rows_kept for r in report.collect())
