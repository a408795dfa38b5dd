"""Files written by the exports and the stored daily table read back
exactly, one folder per page or employee, and reruns and merges are
idempotent."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json
import os
from dataclasses import replace

import pytest

from tests.edge_tables import END, START
from timeclock.plans import attendance as A
from timeclock.plans import daily_table as DT
from timeclock.plans import exports as EX
from timeclock.sources import sinks
from timeclock.sources.tables import Tables


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_json_records_keep_null_fields(edge, out_dir):
    path = os.path.join(out_dir, "detail")
    back = EX.detail_json_export(edge, START, END, path)
    assert back.count() == A.attendance_detail(edge, START, END).count()
    records = [json.loads(line) for f in glob.glob(f"{path}/part-*.json") for line in open(f, encoding="utf-8")]
    eva = [r for r in records if r["emp_id"] == 4][0]
    assert eva["emp_pin"] is None and "emp_lastname" in eva and eva["work_date"] == "2024-01-08"


def test_page_export_writes_one_folder_per_page_in_order(edge, out_dir):
    path = os.path.join(out_dir, "pages")
    written = EX.timesheet_page_export(edge, START, END, path, page_size=5)
    back = EX.read_page_export(edge.punches.sparkSession, path)
    assert as_set(back) == as_set(written)
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{path}/page=*"))
    assert folders == ["page=1", "page=2"]
    files = glob.glob(f"{path}/page=1/*.csv")
    assert len(files) == 1
    with open(files[0], encoding="utf-8", newline="") as fh:
        lines = list(csv.DictReader(fh))
    keys = [(int(r["emp_id"]), r["work_date"]) for r in lines]
    assert keys == sorted(keys)
    assert back.count() == 19
    eva = back.where("emp_id = 4").first()
    assert eva.document == "" and eva.title == "Lista de asistencia del Personal GM"
    assert eva.period == "Del 06-01-2024 al 10-01-2024"


def test_sheet_export_one_folder_per_employee(edge, out_dir):
    path = os.path.join(out_dir, "sheets")
    written = EX.employee_sheet_export(edge, START, END, path, page=2, page_size=5)
    back = EX.read_sheet_export(edge.punches.sparkSession, path)
    assert as_set(back) == as_set(written)
    assert sorted(os.path.basename(p) for p in glob.glob(f"{path}/emp_id=*")) == ["emp_id=10"]
    assert {r.sheet_name for r in back.collect()} == {"Iris Sol"}
    everyone = EX.employee_sheet_export(edge, START, END, os.path.join(out_dir, "all"), page=None)
    assert everyone.select("emp_id").distinct().count() == 6


def test_folders_hold_one_file_with_the_lines_that_spark_writes(spark, out_dir):
    texts = [None, "", " a ", 'q"x', "a,b", "l1\nl2", "\\N", "end\\", "é字"]  # made up for the test
    rows = [(i % 3 if i % 7 else None, i, t, dt.date(2024, 1, 1) if i % 2 else None) for i, t in enumerate(texts * 4)]
    df = spark.createDataFrame(rows, "key long, n int, text string, day date")
    new, old = (os.path.join(out_dir, x) for x in ("new", "old"))
    sinks.write_folder_per_key(df, new, "key", ["n"])
    df.repartition(1).sortWithinPartitions("key", "n").write.options(**sinks._CSV_WRITE).partitionBy("key").csv(old)
    folders = {os.path.basename(p) for p in glob.glob(f"{old}/key=*")}
    assert {"_SUCCESS", *folders} == set(os.listdir(new)) and len(folders) == 4
    for folder in folders:
        assert os.listdir(f"{new}/{folder}") == ["rows.csv"]
        with open(f"{new}/{folder}/rows.csv", "rb") as a, open(glob.glob(f"{old}/{folder}/*.csv")[0], "rb") as b:
            assert a.read() == b.read()
    with pytest.raises(FileExistsError):
        sinks.write_folder_per_key(df, new, "key", ["n"])


def test_exports_of_one_employee(edge, out_dir):
    pages = EX.timesheet_page_export(edge, START, END, os.path.join(out_dir, "one"), emp_id=2)
    assert {(r.emp_id, r.page, r.title) for r in pages.collect()} == {(2, 1, "Lista de asistencia Personal")}
    sheets = EX.employee_sheet_export(edge, START, END, os.path.join(out_dir, "sheet"), emp_id=2)
    assert {r.emp_id for r in sheets.collect()} == {2}
    assert {r.work_date for r in sheets.collect()} == {dt.date(2024, 1, 8), dt.date(2024, 1, 9)}


def test_empty_page_writes_no_sheet(edge, out_dir):
    path = os.path.join(out_dir, "none")
    written = EX.employee_sheet_export(edge, START, END, path, page=7, page_size=5)
    assert written.count() == 0
    assert EX.read_sheet_export(edge.punches.sparkSession, path).count() == 0
    assert glob.glob(f"{path}/emp_id=*") == []


def test_daily_table_rerun_for_a_range_changes_nothing(edge, out_dir):
    path = os.path.join(out_dir, "daily")
    DT.load_daily_table(edge, path)
    full = as_set(DT.read_daily_table(edge.punches.sparkSession, path, edge))
    DT.load_daily_table(edge, path, START, END)
    assert as_set(DT.read_daily_table(edge.punches.sparkSession, path, edge)) == full
    dates = {r.work_date for r in DT.read_daily_table(edge.punches.sparkSession, path, edge).collect()}
    assert dt.date(2023, 1, 10) in dates


def test_merge_of_late_punches_equals_a_full_load(edge, out_dir):
    spark = edge.punches.sparkSession
    full_path, merged_path = os.path.join(out_dir, "full"), os.path.join(out_dir, "merged")
    DT.load_daily_table(edge, full_path)
    cutoff = dt.datetime(2024, 1, 9, 0, 0)
    early = Tables(DT.punches_uploaded_until(edge.punches, cutoff), edge.employees, edge.departments, edge.companies)
    DT.load_daily_table(early, merged_path)
    before = as_set(DT.read_daily_table(spark, merged_path, edge))
    late = DT.punches_uploaded_after(edge.punches, cutoff)
    DT.merge_late_punches(merged_path, late)
    once = as_set(DT.read_daily_table(spark, merged_path, edge))
    DT.merge_late_punches(merged_path, late)
    assert as_set(DT.read_daily_table(spark, merged_path, edge)) == once == as_set(DT.read_daily_table(spark, full_path, edge))
    assert before != once


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = "file:" + path


class _Session:
    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_shared_folder_is_required_on_a_cluster_only():
    import pytest

    from timeclock.sources.storage import new_run_dir, shared_dir

    local = _Session("local[4]")
    first = shared_dir(local)
    assert first.startswith("file:") and shared_dir(local) == first
    assert new_run_dir(local, "job").startswith(first + "/timeclock/job/run-")
    with pytest.raises(RuntimeError):
        shared_dir(_Session("spark://cluster:7077"))


def test_reports_from_the_stored_table_equal_reports_from_punches(edge, out_dir):
    from timeclock.operators import grid as G
    from timeclock.plans.attendance import attendance_days

    spark = edge.punches.sparkSession
    path = os.path.join(out_dir, "stored")
    DT.load_daily_table(edge, path)
    stored = DT.days_from_daily_table(spark, path, edge, START, END)
    direct = attendance_days(edge, START, END)
    cols = sorted(direct.columns)
    assert as_set(stored.select(*cols)) == as_set(direct.select(*cols))
    assert as_set(G.attendance_grid(stored).select("emp_id", "work_date", "status")) == as_set(
        G.attendance_grid(direct).select("emp_id", "work_date", "status")
    )
    one = DT.days_from_daily_table(spark, path, edge, START, END, emp_id=2)
    assert {r.emp_id for r in one.collect()} == {2}
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(work_date" in plan


def test_a_stopped_merge_is_completed_by_running_it_again(edge, out_dir):
    spark = edge.punches.sparkSession
    path, full = os.path.join(out_dir, "merged"), os.path.join(out_dir, "full")
    DT.load_daily_table(edge, full)
    cutoff = dt.datetime(2024, 1, 9, 0, 0)
    DT.load_daily_table(replace(edge, punches=DT.punches_uploaded_until(edge.punches, cutoff)), path)
    late = DT.punches_uploaded_after(edge.punches, cutoff)
    # A merge that stopped half-way has added only some of its dates.
    DT.merge_late_punches(path, late.where("punch_time < '2024-01-10'"))
    DT.merge_late_punches(path, late)
    want = as_set(DT.read_daily_table(spark, full, edge))
    assert as_set(DT.read_daily_table(spark, path, edge)) == want
    compact = os.path.join(out_dir, "compact")
    DT.compact_daily_table(spark, path, compact)
    assert as_set(DT.read_daily_table(spark, compact, edge)) == want
    assert spark.read.parquet(compact).count() == DT.stored_days(spark, path).count()


def test_days_of_a_person_whose_record_arrives_late(edge, out_dir):
    spark = edge.punches.sparkSession
    path = os.path.join(out_dir, "late_record")
    early = edge.punches.where("emp_id = 1 AND punch_time < '2024-01-08 12:00:00'")
    DT.load_daily_table(replace(edge, punches=early), path)
    without = replace(edge, employees=edge.employees.where("id <> 1"))
    assert DT.read_daily_table(spark, path, without).count() == 0
    DT.merge_late_punches(path, edge.punches.where("emp_id = 1 AND punch_time > '2024-01-08 12:00:00' AND punch_time < '2024-01-09'"))
    row = DT.read_daily_table(spark, path, edge).where("work_date = '2024-01-08'").first()
    assert (row.first_in, row.last_out) == ("08:00", "17:00")


def test_a_rerun_empties_dates_without_punches(edge, out_dir):
    spark = edge.punches.sparkSession
    path = os.path.join(out_dir, "withdrawn")
    DT.load_daily_table(edge, path)
    before = {r.work_date for r in DT.read_daily_table(spark, path, edge).collect()}
    gone = dt.date(2024, 1, 8)
    DT.load_daily_table(replace(edge, punches=edge.punches.where("date(punch_time) <> '2024-01-08'")), path, gone, gone)
    assert {r.work_date for r in DT.read_daily_table(spark, path, edge).collect()} == before - {gone}
