"""Split numbering equals a plain window numbering, also for a hot group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from lessonboard.operators.common import number_rows


def test_number_rows_matches_row_number(spark):
    df = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 17).cast("string"))).alias("g"),
        (F.col("id") * 7 % 23).alias("b"),
        F.col("id").alias("tie"),
    )
    got = number_rows(df, ["g"], [["b"]], [F.col("tie")])
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("b", "tie")).cast("int"))
    assert got.select(want.columns).exceptAll(want).count() == 0
    assert got.count() == 5000
