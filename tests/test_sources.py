"""Export readers: workbooks and CSV files built here, read back typed, with file and row numbers."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest

from learnlytics import schemas
from learnlytics.sources import workbooks
from learnlytics.sources.tables import TableFolder, append_rows, read_table, write_new_table
from files import write_workbook


def test_works_workbook_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="learnlytics-xlsx-")
    header = list(workbooks.WORKS_HEADERS)
    first = [[1000116, 7000002, 5001009, "a.pdf;b.png", datetime(2024, 5, 11, 8, 59, 9, 226000)],
             [1000132, 7000005, 5002021, None, datetime(2025, 1, 1, 0, 0, 0)],
             [],
             [1000009, 7000002, 5001015, "c.py", "2024/3/5 9:07"]]
    write_workbook(os.path.join(folder, "a.xlsx"), header, first)
    write_workbook(os.path.join(folder, "b.xlsx"), header[::-1], [[None, "x.pdf", 5001001, 7000001, 1000001]])
    rows = workbooks.read_workbooks(spark, folder, schemas.WORKS_EXPORT, workbooks.WORKS_HEADERS).collect()
    got = {(os.path.basename(r.source_file), r.source_row): r for r in rows}
    assert set(got) == {("a.xlsx", 1), ("a.xlsx", 2), ("a.xlsx", 4), ("b.xlsx", 1)}
    assert got[("a.xlsx", 1)].submit_time == datetime(2024, 5, 11, 8, 59, 9, 226000)
    assert got[("a.xlsx", 1)].attachment == "a.pdf;b.png" and got[("a.xlsx", 1)].user_id == 1000116
    assert got[("a.xlsx", 2)].attachment is None
    assert got[("a.xlsx", 4)].submit_time == datetime(2024, 3, 5, 9, 7)
    assert (got[("b.xlsx", 1)].user_id, got[("b.xlsx", 1)].submit_time) == (1000001, None)


def test_users_workbook_by_position_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="learnlytics-xlsx-")
    # Made-up accounts for the test.
    write_workbook(os.path.join(folder, "users.xlsx"), ["id", "用户名", "手机", "学号", "姓名", "邮箱", "注册时间"],
                   [[17, "stu17 ", "0086-1380000", "007", "王小明", None, "2024/3/5 9:07"]])
    schema = schemas.USERS_EXPORT
    row = workbooks.read_workbooks(spark, folder, schema).collect()[0]
    assert (row.user_id, row.user_name, row.phone, row.ssid, row.real_name) == (17, "stu17 ", "0086-1380000", "007",
                                                                               "王小明")
    assert row.email is None and row.registered_at == "2024/3/5 9:07" and row.source_row == 1


def test_new_table_write_and_append(spark, sf001):
    folder = tempfile.mkdtemp(prefix="learnlytics-tables-")
    roles = TableFolder(spark, sf001).user_roles
    written = write_new_table(roles, f"{folder}/roles", schemas.USER_ROLES)
    assert written.count() == roles.count()
    append_rows(roles.limit(3), f"{folder}/roles")
    assert read_table(spark, f"{folder}/roles", schemas.USER_ROLES).count() == roles.count() + 3


def test_roster_workbook_with_class_column_filled_later(spark):
    folder = tempfile.mkdtemp(prefix="learnlytics-xlsx-")
    # Made-up roster for the test.
    write_workbook(os.path.join(folder, "roster.xlsx"), ["姓名", "学号/工号", "备注"],
                   [["王小明", "2024001", "x"], ["Ann Lee ", "007", None], [None, "2024003", None]])
    rows = workbooks.read_workbooks(spark, folder, schemas.ROSTER, workbooks.ROSTER_HEADERS).collect()
    assert sorted((r.source_row, r.student_no, r.name, r.class_id) for r in rows) == [
        (1, "2024001", "王小明", None), (2, "007", "Ann Lee ", None), (3, "2024003", None, None)]
    write_workbook(os.path.join(folder, "class_7000002.xlsx"), ["姓名", "学号/工号"], [["Bo", "9"]])
    filled = workbooks.class_id_from_file(
        workbooks.read_workbooks(spark, folder, schemas.ROSTER, workbooks.ROSTER_HEADERS)).collect()
    assert sorted((r.name, r.class_id) for r in filled if r.name in ("Bo", "王小明")) == [
        ("Bo", 7000002), ("王小明", None)]


def test_command_line_runs_a_job(spark, sf001, capsys):
    from learnlytics.__main__ import available_jobs, main

    assert "award_badges" in available_jobs() and "sync_all" in available_jobs()
    assert main(["--list"]) == 0 and "student_work_report" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="learnlytics-cli-"), "completions")
    assert main(["student_completions", sf001, out]) == 0
    assert spark.read.parquet(out).count() == TableFolder(spark, sf001).student_works.select(
        "class_id", "user_id").distinct().count()


@pytest.mark.parametrize("job,given,holds", [
    ("completion_leaderboard", ["k=3"], "position <= 3"),
    ("clean_visits", ["course_id=900", "min_seconds=60"], "course_id = 900 and duration_s > 60"),
    ("visit_times", ["tz=Asia/Shanghai"], "left(enter_local, 10) >= '2024-02-19'"),
    ("learner_levels", ['weights={"point_gap": 1e9}', "gaps=[1, 1, 1, 1]"],
     "level = points and (track <> 'persistence' or points = 0)"),
])
def test_command_line_passes_parameters(spark, sf001, job, given, holds):
    from learnlytics.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="learnlytics-cli-"), job)
    assert main([job, sf001, out, *[part for g in given for part in ("--set", g)]]) == 0
    rows = spark.read.parquet(out)
    assert rows.count() > 0 and rows.filter(f"not ({holds})").count() == 0


def test_command_line_refuses_unknown_parameters(sf001):
    from learnlytics.__main__ import main

    with pytest.raises(SystemExit):
        main(["clean_visits", sf001, "unused", "--set", "nothing=1"])


@pytest.mark.parametrize("job", ["sync_users", "sync_courses", "sync_activities", "sync_classes", "sync_enrollment", "sync_works"])
def test_second_sync_goes_on_from_the_first(spark, sf001, caplog, job):
    from learnlytics.__main__ import main

    folder = tempfile.mkdtemp(prefix="learnlytics-cli-")
    assert main([job, sf001, f"{folder}/first"]) == 0
    caplog.clear()
    assert main([job, sf001, f"{folder}/second", "--set", f"stored={folder}/first"]) == 0
    assert "0 inserted" in caplog.text and ("0 updated" in caplog.text or job == "sync_enrollment")
    first, second = (spark.read.parquet(f"{folder}/{run}") for run in ("first", "second"))
    assert first.count() == second.count() and first.exceptAll(second).count() == 0


def test_log_written_by_date_prunes_the_export_window(spark, sf001):
    from learnlytics.operators import clean
    from learnlytics.sources.tables import write_log_by_date

    log = TableFolder(spark, sf001).access_log
    folder = os.path.join(tempfile.mkdtemp(prefix="learnlytics-bydate-"), "access_log")
    write_log_by_date(log, folder)
    by_date = spark.read.parquet(folder)
    window = clean.export_window(by_date, "2024-9-1", "2024-10-01")
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(visit_date" in plan
    expected = clean.export_window(log, "2024-9-1", "2024-10-01")
    assert sorted(r.source_row for r in window.collect()) == sorted(r.source_row for r in expected.collect())


def test_time_cells_without_a_date_are_null():
    assert [workbooks.serial_to_text(x) for x in ("NaN", "inf", "-inf", "1e30", "-1e9")] == [None] * 5
    assert workbooks.serial_to_text("45000.5") == "2023-03-15 12:00:00.000" and workbooks.serial_to_text("soon") == "soon"
