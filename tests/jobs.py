"""Discovery of jobs, their SQL statements and their documented columns."""

from __future__ import annotations

import glob
import importlib
import inspect
import os
import re

DOMAINS = ["banking", "subscriptions", "delivery", "clickstream", "retail", "interests",
           "loyalty", "merchandising", "integrity"]


def module(domain: str):
    return importlib.import_module(f"bizlens.plans.{domain}")


def jobs_with_sql() -> list[tuple[str, str]]:
    """(domain, job) for every job that has a SQL statement beside it."""
    out = []
    for d in DOMAINS:
        folder = os.path.dirname(module(d).__file__)
        out += [(d, os.path.basename(p)[:-4]) for p in sorted(glob.glob(f"{folder}/*.sql"))]
    return out


_COLUMN = re.compile(r"(\w+) (decimal\(\d+,\d+\)|array<\w+>|timestamp_ntz|\w+)")


def documented_columns(fn) -> list[tuple[str, str]]:
    """Columns listed after 'Columns:' in a job's docstring, as (name, type) pairs."""
    doc = inspect.getdoc(fn) or ""
    text = doc.split("Columns:", 1)[1]
    return _COLUMN.findall(" ".join(text.split()))
