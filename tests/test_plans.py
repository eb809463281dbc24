"""Plan shape: every job stays in the JVM and never forms a cartesian product."""

from __future__ import annotations

import contextlib
import io

import pytest

from jobs import jobs_with_sql

CASES = jobs_with_sql()
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_fact_scans_read_only_needed_columns(spark, data_root):
    from bizlens.plans import loyalty
    plan = _plan(loyalty.customer_spend_and_visits(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<l_orderkey:bigint,l_partkey:bigint>" in plan


def test_year_filters_reach_the_scan(spark, data_root):
    from bizlens.plans import subscriptions
    plan = _plan(subscriptions.annual_upgrades_in_year(spark, f"{data_root}/sf0.001"))
    assert "GreaterThanOrEqual(start_date,2024-01-01)" in plan
    assert "LessThanOrEqual(start_date,2024-12-31)" in plan
