"""Estimates are held against what happened later, and against rows worked out by hand (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from bizlens.plans import retail, subscriptions
from bizlens.sources import SCHEMAS
from jobs import documented_columns

D = dt.date


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_churners_stand_out(spark, data_root, folder):
    job = subscriptions.churn_risk(spark, f"{data_root}/{folder}")
    assert [(f.name, f.dataType.simpleString()) for f in job.schema] == documented_columns(subscriptions.churn_risk)
    found = job.toPandas()
    assert found["customer_id"].is_unique and found["risk"].between(0, 1).all()
    left, stayed = found[found["churned"]]["risk"], found[~found["churned"]]["risk"].to_numpy()
    above = sum((stayed < r).mean() + (stayed == r).mean() / 2 for r in left) / len(left)
    assert above > 0.7 and abs(found["risk"].mean() - found["churned"].mean()) < 0.03


def test_churn_rates_by_time_on_the_plan(spark, tmp_path):
    def log(*late):
        start = D(2025, 1, 1)
        steps = [(c, 1, start) for c in range(10)] + [(c, 4, start + dt.timedelta(100)) for c in range(5)]
        steps += [(20, 2, D(2025, 6, 1)), (21, 0, D(2025, 6, 1)), (None, 1, start), (22, None, start), *late]
        path = f"{tmp_path}/{len(late)}"
        spark.createDataFrame(steps, SCHEMAS["subscriptions"]).write.parquet(f"{path}/subscriptions.parquet")
        return path

    quiet = {r.customer_id: r for r in subscriptions.churn_risk(spark, log((30, 0, D(2025, 12, 1)))).collect()}
    busy = {r.customer_id: r for r in subscriptions.churn_risk(spark, log((30, 0, D(2025, 12, 1)), (7, 4, D(2025, 9, 3)), (8, 4, D(2025, 12, 1)))).collect()}
    assert set(quiet) == set(busy) == {5, 6, 7, 8, 9, 20, None}
    assert {c: r.risk for c, r in quiet.items()} == {c: r.risk for c, r in busy.items()}
    assert {c for c, r in busy.items() if r.churned} == {7, 8}  # the split is on 2 September


def test_churn_odds_by_hand(spark):
    # Three stays of 40 days or more are looked at on day 15; one of them ends in churn within 90 days.
    log = spark.createDataFrame([(1, 1, D(2025, 1, 1)), (1, 4, D(2025, 2, 10)), (2, 1, D(2025, 1, 1)), (2, 2, D(2025, 2, 10)), (3, 1, D(2025, 1, 1))],
                                SCHEMAS["subscriptions"])
    odds = {(r.plan_id, r.band): r.risk for r in subscriptions.churn_odds(log, subscriptions.F.lit(D(2025, 4, 20)), prior=0.0001).collect()}
    assert len(odds) == 72 and odds[1, 0] == pytest.approx(1 / 3, abs=1e-4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_beat_repeating_the_year_before(spark, data_root, folder):
    job = retail.next_season_sales_forecast(spark, f"{data_root}/{folder}")
    assert [(f.name, f.dataType.simpleString()) for f in job.schema] == documented_columns(retail.next_season_sales_forecast)
    sales = {(r.region, r.platform, r.week_date): r.sales for r in
             retail.weekly_rows(spark, f"{data_root}/{folder}").groupBy("region", "platform", "week_date").agg({"sales": "sum"})
             .withColumnRenamed("sum(sales)", "sales").collect()}
    rows = job.collect()
    assert len({(r.kind, r.region, r.platform, r.week_date) for r in rows}) == len(rows)
    pairs = [(r.actual_sales, r.forecast_sales, sales.get((r.region, r.platform, r.week_date - dt.timedelta(364)))) for r in rows if r.kind == "check"]
    pairs = [p for p in pairs if None not in p]
    assert sum(abs(a - f) for a, f, _ in pairs) < 0.9 * sum(abs(a - b) for a, _, b in pairs)


def test_seasons_and_new_series(spark, tmp_path):
    # June sells three times as much as March everywhere; the second region is ten times as large, the third one new.
    weeks = {D(2023, 3, 6): 100, D(2023, 6, 5): 300, D(2024, 3, 4): 100, D(2024, 6, 3): 300}
    rows = [(f"{d.day}/{d.month}/{d:%y}", region, "Retail", "C1", "New", 1, n * size) for d, n in weeks.items() for region, size in (("a", 1), ("b", 10))]
    rows += [("4/3/24", "c", "Retail", "C1", "New", 1, 50), ("no date", "d", "Retail", "C1", "New", 1, 50)]
    spark.createDataFrame(rows, SCHEMAS["weekly_sales"]).write.parquet(f"{tmp_path}/weekly_sales.parquet")
    found = {(r.kind, r.region, r.week_date): (r.actual_sales, r.forecast_sales and round(r.forecast_sales, 6))
             for r in retail.next_season_sales_forecast(spark, str(tmp_path)).collect()}
    assert len(found) == 12
    assert found["check", "a", D(2024, 6, 3)] == (300, 300) and found["check", "b", D(2024, 3, 4)] == (1000, 1000)
    assert found["check", "c", D(2024, 3, 4)] == (50, None) and found["check", "c", D(2024, 6, 3)] == (None, None)
    assert found["plan", "b", D(2025, 6, 2)][0] is None and 2500 < found["plan", "b", D(2025, 6, 2)][1] < 3200
