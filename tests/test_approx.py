"""Approximate figures stay within their stated error of the exact ones."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from timeclock.plans import approx as AP
from timeclock.plans import dashboard as D
from timeclock.sources.tables import scan_tables

AS_OF = dt.date(2026, 4, 15)


def test_present_headcount_estimate(spark, sf001):
    tables = scan_tables(spark, sf001)
    from pyspark.sql import functions as F

    from timeclock.operators.punches import attributed_punches

    exact = {
        r.work_date: r.n
        for r in attributed_punches(tables.punches)
        .groupBy(F.col("punch_time").cast("date").alias("work_date"))
        .agg(F.count_distinct("emp_id").alias("n"))
        .collect()
    }
    est = {r.work_date: r.employees_estimate for r in AP.approx_present_headcount(tables).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= (1 if n < 20 else 0.05 * n)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_top_employees_estimate(spark, data_dir, size):
    tables = scan_tables(spark, os.path.join(data_dir, size))
    exact = {(r.emp_firstname, r.emp_lastname): r.punch_count for r in D.punch_counts_by_name(tables, AS_OF).collect()}
    got = {(r.emp_firstname, r.emp_lastname): r.count_estimate for r in AP.approx_top_employees(tables, AS_OF).collect()}
    total, fifth = sum(exact.values()), sorted(exact.values(), reverse=True)[4]
    assert len(got) == 5
    for pair, estimate in got.items():
        assert abs(estimate - exact[pair]) <= 0.005 * total
    assert all(pair in got for pair, n in exact.items() if n > fifth + 0.01 * total)
