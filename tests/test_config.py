"""Argument checks that need no data: shift policies and JDBC reads."""

from __future__ import annotations

import pytest

from timeclock.policy import ShiftPolicy
from timeclock.sources.jdbc import read_jdbc_table


def test_shift_policy_rejects_impossible_shifts():
    with pytest.raises(ValueError):
        ShiftPolicy(start_min=1020, end_min=480)
    with pytest.raises(ValueError):
        ShiftPolicy(end_min=24 * 60)
    with pytest.raises(ValueError):
        ShiftPolicy(lunch_start_min=900, lunch_end_min=840)
    with pytest.raises(ValueError):
        ShiftPolicy(required_minutes=-1)
    assert ShiftPolicy(required_minutes=510).required_minutes == 510


def test_split_jdbc_read_needs_bounds(spark):
    # the URL is made up for the test; the check fails before any connection
    with pytest.raises(ValueError):
        read_jdbc_table(spark, "jdbc:made-up://nowhere", "att_punches", split_column="emp_id")
