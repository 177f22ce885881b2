"""CSV exports with the spreadsheet's own headers read like the Parquet exports."""

from lessonboard.operators.cleaning import prepare_log
from lessonboard.sources import read_archive, read_lesson_log, read_schedule


def test_csv_with_original_headers(spark, tmp_path):
    live = tmp_path / "live.csv"
    # Made-up pseudonyms for the test; a quoted cell spans two lines.
    live.write_text(
        "row_no,날짜,이름,반코드,출석,어휘점수,스펠점수,독해점수,문법점수,시험유형,문맥과제,독해과제,문법과제\n"
        '1,2026. 3. 2,D01,중등,출석,100,95,90,,,완료,"two\nlines",\n'
        "2,46083, D02 ,초등,결석,,,,,,,,\n",
        encoding="utf-8",
    )
    df = read_lesson_log(spark, str(live))
    rows = prepare_log(read_archive(spark, None), df).orderBy("row_no").collect()
    assert [r.student for r in rows] == ["D01", "D02"]
    assert rows[0].class_code == "중등" and rows[0].vocab == 100.0 and rows[0].hw_reading == "two\nlines"
    assert str(rows[1].lesson_date) == "2026-03-02"


def test_missing_archive_and_schedule_are_empty(spark, tmp_path):
    assert read_archive(spark, str(tmp_path / "nope.parquet")).count() == 0
    assert read_schedule(spark, None).count() == 0


def test_schedule_csv_with_original_headers(spark, tmp_path):
    from lessonboard.operators.cleaning import clean_schedule

    path = tmp_path / "schedule.csv"
    # Made-up pseudonyms for the test.
    path.write_text(
        "row_no,StudentName,TestDate,RangeStart,RangeEnd,BookName,Options\n"
        "1, D01 ,2026. 3. 2, 3.7 ,12.2,수능필수 2판,파생어 포함\n"
        "2,,2026-02-30,a,,독해교재 1,\n",
        encoding="utf-8",
    )
    rows = clean_schedule(read_schedule(spark, str(path))).orderBy("row_no").collect()
    assert (rows[0].student, str(rows[0].test_date), rows[0].range_start, rows[0].range_end) == ("D01", "2026-03-02", 3, 12)
    assert (rows[0].book_name, rows[0].options) == ("수능필수 2판", "파생어 포함")
    assert (rows[1].student, rows[1].test_date, rows[1].range_start, rows[1].range_end) == (None, None, None, None)


def test_numbering_csv_rows_does_not_shuffle_them_by_file(spark, tmp_path):
    # Made-up lessons. Without size estimates a small tab is joined like a large one.
    folder = tmp_path / "live.csv"
    folder.mkdir()
    for part, names in (("a", ["D01", "D02"]), ("b", ["D03"])):
        (folder / f"{part}.csv").write_text("이름,날짜\n" + "".join(f"{n},2026-03-02\n" for n in names), encoding="utf-8")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = read_lesson_log(spark, str(folder))
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert {(r.row_no, r.student) for r in df.collect()} == {(1, "D01"), (2, "D02"), (3, "D03")}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
