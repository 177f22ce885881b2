import datetime as dt

from pyspark.sql import functions as F

from lessonboard.functions import mask_name, parse_date_text, parse_number_text, strip_text


def _one(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_strip_removes_unicode_space(spark):
    out = _one(spark, ["\t가나　", "  x  ", None, " "], strip_text)
    assert out == ["가나", "x", None, ""]


def test_every_spelling_reads_the_same_day(spark):
    spellings = ["2026-01-05", "2026-1-5", "2026. 1. 5", "2026.01.05", "2026/1/5", "46027", " 2026-01-05 "]
    assert _one(spark, spellings, parse_date_text) == [dt.date(2026, 1, 5)] * len(spellings)


def test_bad_dates_are_null(spark):
    bad = ["", "nan", "None", "2026-02-30", "3월 5일", "2026-03", "26-1-5", "2026-1/5", "0", "20260105", None]
    assert _one(spark, bad, parse_date_text) == [None] * len(bad)


def test_scores(spark):
    cells = ["95", "97.5", "95점", "nan", "", " 101 ", "-3", "1e2", "100/100", None, "inf"]
    assert _one(spark, cells, parse_number_text) == [95.0, 97.5, None, None, None, 101.0, -3.0, None, None, None, None]


def test_masks_keep_length(spark):
    # Made-up names for the test.
    names = ["가", "가나", "가나다", "가나다B"]
    assert _one(spark, names, mask_name) == ["가", "가□", "가□다", "가□□B"]


def test_mask_counts_code_points_of_decomposed_hangul(spark):
    import unicodedata

    nfd = unicodedata.normalize("NFD", "한")  # three code points
    assert _one(spark, [nfd], mask_name) == [nfd[0] + "□" + nfd[-1]]
