"""Laws that hold on the whole small tables, whatever the partitioning."""

from pyspark.sql import functions as F

from lessonboard.operators import board, report
from lessonboard.plans.prepare import prepare


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_positions_are_dense(spark, small_dir):
    p = prepare(spark, small_dir)
    tl = report.student_timeline(p.log)
    per = tl.groupBy("student").agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("m"), F.countDistinct("position").alias("d"))
    assert per.filter((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count() == 0


def test_masks_keep_length(spark, small_dir):
    p = prepare(spark, small_dir)
    masks = board.masked_names(p.log)
    assert masks.filter(F.length("student") != F.length("masked")).count() == 0
