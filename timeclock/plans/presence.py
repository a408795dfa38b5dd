"""Who was on site, how long and with whom, from the order of the punches alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeclock.functions.time import work_date
from timeclock.operators.punches import attributed_punches, distinct_punches, employee_days, latest_punches
from timeclock.operators.stays import employee_minutes, minutes_between, since_last, with_stays


def paired_work_time(punches: DataFrame, tap_minutes: int = 1, gap_hours: int = 12) -> DataFrame:
    """Time worked per attendance, from pairs of punches: in and out, in and out again.

    Minutes at most ``tap_minutes`` after the one before are double taps and left out.
    A last punch without a partner adds no time and makes the attendance incomplete.
    """
    tapped = employee_minutes(punches).withColumn("since", since_last())
    kept = with_stays(tapped.where(F.col("since").isNull() | (F.col("since") > tap_minutes)).drop("since"), gap_hours)
    in_stay = Window.partitionBy("emp_id", "stay").orderBy("minute")
    paired = kept.withColumns({"number": F.row_number().over(in_stay), "worked": minutes_between(F.lag("minute").over(in_stay), F.col("minute"))})
    attendances = paired.groupBy("emp_id", "stay").agg(
        F.min("minute").alias("started"),
        F.max("minute").alias("ended"),
        F.count("*").alias("punches"),
        F.coalesce(F.sum(F.when(F.col("number") % 2 == 0, F.col("worked"))), F.lit(0)).alias("worked_minutes"),
    )
    return attendances.drop("stay").withColumn("complete", F.col("punches") % 2 == 0)


def last_seen(punches: DataFrame, employees: DataFrame) -> DataFrame:
    """When and at which clock everybody was last seen, people without a staff record included.

    ``full_name`` leaves out missing parts and is null for people without a record.
    """
    name = F.concat_ws(" ", "emp_firstname", "emp_lastname")
    names = employees.select(F.col("id").alias("emp_id"), name.alias("full_name"))
    seen = latest_punches(punches).withColumnRenamed("punch_time", "last_seen")
    return seen.join(names, "emp_id", "left").select("emp_id", "full_name", "last_seen", "terminal_sn", "terminal_alias")


def site_occupancy(punches: DataFrame, gap_hours: int = 12) -> DataFrame:
    """People on site in each hour, and the most at one time.

    An employee is on site from the first to the last minute of a stay.  Each stay is
    cut into hours, and comings and goings are added up within each hour, so no task
    follows the whole calendar.
    """
    stays = with_stays(employee_minutes(punches), gap_hours).groupBy("emp_id", "stay").agg(F.min("minute").alias("first"), F.max("minute").alias("last"))

    def hour(column: str) -> Column:
        return F.col(column) - F.make_dt_interval(mins=F.minute(column))

    hours = F.explode(F.sequence(hour("first"), hour("last"), F.make_dt_interval(hours=F.lit(1)))).alias("hour")
    present = stays.select("emp_id", "first", "last", hours)
    # Minute of the hour in which the employee comes, and the one after the last.
    comes = F.greatest(minutes_between(F.col("hour"), F.col("first")), F.lit(0))
    goes = F.least(minutes_between(F.col("hour"), F.col("last")), F.lit(59)) + 1
    steps = F.array(F.struct(comes.alias("minute"), F.lit(1).alias("step")), F.struct(goes.alias("minute"), F.lit(-1).alias("step")))
    changes = present.select("hour", F.inline(steps)).groupBy("hour", "minute").agg(F.sum("step").alias("step"))
    at_once = F.sum("step").over(Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0))
    peaks = changes.withColumn("at_once", at_once).groupBy("hour").agg(F.max("at_once").alias("peak"))
    people = present.groupBy("hour").agg(F.count_distinct("emp_id").alias("people"))
    return people.join(peaks, "hour")


def companion_punches(punches: DataFrame, gap_seconds: int = 10, min_days: int = 5) -> DataFrame:
    """Pairs of employees who punched right after one another on several days.

    Neighbours are looked for per clock and date, so that a busy clock is spread over
    its dates.
    """
    made = distinct_punches(attributed_punches(punches).select("punch_id", "emp_id", "punch_time", "terminal_sn")).withColumn("day", work_date())
    queue = Window.partitionBy("terminal_sn", "day").orderBy("punch_time", "punch_id")
    neighbours = made.select("day", "emp_id", "punch_time", F.lag("emp_id").over(queue).alias("other"), F.lag("punch_time").over(queue).alias("before"))
    close = (F.col("emp_id") != F.col("other")) & (F.col("punch_time") <= F.col("before") + F.make_dt_interval(secs=F.lit(gap_seconds)))
    pair = [F.least("emp_id", "other").alias("emp_a"), F.greatest("emp_id", "other").alias("emp_b")]
    together = neighbours.where(close).select(*pair, "day").distinct()
    often = together.groupBy("emp_a", "emp_b").agg(F.count("*").alias("days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    often = often.where(F.col("days") >= min_days)
    present = employee_days(punches)
    a, b = (present.select(F.col("emp_id").alias(side), "work_date") for side in ("emp_a", "emp_b"))
    common = often.select("emp_a", "emp_b").join(a, "emp_a").join(b, ["emp_b", "work_date"])
    counted = common.groupBy("emp_a", "emp_b").agg(F.count("*").alias("common_days"))
    return often.join(counted, ["emp_a", "emp_b"]).select("emp_a", "emp_b", "days", "common_days", "first_day", "last_day")


# ---------------------------------------------------------------------------
# DuckDB reference SQL.

_MINUTES_SQL = """
WITH m AS (
  SELECT DISTINCT emp_id, date_trunc('minute', punch_time) AS t FROM att_punches WHERE emp_id IS NOT NULL AND punch_time IS NOT NULL
), s AS (
  SELECT *, date_diff('minute', lag(t) OVER (PARTITION BY emp_id ORDER BY t), t) AS since FROM m
)
"""

PAIRED_WORK_TIME_SQL = _MINUTES_SQL + """, k AS (
  SELECT emp_id, t, date_diff('minute', lag(t) OVER (PARTITION BY emp_id ORDER BY t), t) AS since FROM s WHERE since IS NULL OR since > 1
), a AS (
  SELECT *, SUM(CASE WHEN since IS NULL OR since > 720 THEN 1 ELSE 0 END) OVER (PARTITION BY emp_id ORDER BY t) AS stay FROM k
), n AS (
  SELECT *, row_number() OVER (PARTITION BY emp_id, stay ORDER BY t) AS n FROM a
)
SELECT emp_id, MIN(t) AS started, MAX(t) AS ended, COUNT(*) AS punches,
       CAST(COALESCE(SUM(since) FILTER (n % 2 = 0), 0) AS BIGINT) AS worked_minutes, COUNT(*) % 2 = 0 AS complete
FROM n GROUP BY emp_id, stay
"""

SITE_OCCUPANCY_SQL = _MINUTES_SQL + """, a AS (
  SELECT *, SUM(CASE WHEN since IS NULL OR since > 720 THEN 1 ELSE 0 END) OVER (PARTITION BY emp_id ORDER BY t) AS stay FROM s
), stays AS (
  SELECT emp_id, MIN(t) AS lo, MAX(t) AS hi FROM a GROUP BY emp_id, stay
), minutes AS (
  SELECT emp_id, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute FROM stays
), busy AS (
  SELECT minute, COUNT(*) AS n FROM minutes GROUP BY 1
)
SELECT h.hour, h.people, MAX(b.n) AS peak
FROM (SELECT date_trunc('hour', minute) AS hour, COUNT(DISTINCT emp_id) AS people FROM minutes GROUP BY 1) h
JOIN busy b ON date_trunc('hour', b.minute) = h.hour GROUP BY 1, 2
"""

COMPANION_PUNCHES_SQL = """
WITH p AS (
  SELECT DISTINCT punch_id, emp_id, punch_time, terminal_sn FROM att_punches WHERE emp_id IS NOT NULL AND punch_time IS NOT NULL
), q AS (
  SELECT *, lag(emp_id) OVER w AS other, lag(punch_time) OVER w AS before FROM p
  WINDOW w AS (PARTITION BY terminal_sn ORDER BY punch_time, punch_id)
), c AS (
  SELECT DISTINCT least(emp_id, other) AS emp_a, greatest(emp_id, other) AS emp_b, CAST(punch_time AS DATE) AS day FROM q
  WHERE emp_id <> other AND CAST(before AS DATE) = CAST(punch_time AS DATE) AND punch_time <= before + INTERVAL 10 SECOND
), often AS (
  SELECT emp_a, emp_b, COUNT(*) AS days, MIN(day) AS first_day, MAX(day) AS last_day FROM c GROUP BY 1, 2 HAVING COUNT(*) >= 5
), d AS (SELECT DISTINCT emp_id, CAST(punch_time AS DATE) AS day FROM p)
SELECT emp_a, emp_b, days, COUNT(*) AS common_days, first_day, last_day
FROM often JOIN d a ON a.emp_id = emp_a JOIN d b ON b.emp_id = emp_b AND b.day = a.day GROUP BY ALL
"""
