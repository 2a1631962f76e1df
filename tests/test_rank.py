"""The distributed positional rank equals row_number over a window."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from revlens.operators.rank import positions_within


def test_positions_match_row_number_with_a_hot_group(spark):
    ids = spark.range(6000)
    group = (
        F.when(F.col("id") % 10 < 7, "hot")
        .when(F.col("id") % 10 == 7, F.lit(None))
        .otherwise(F.concat(F.lit("g"), (F.col("id") % 13).cast("string")))
    )
    df = ids.select(group.alias("g"), F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 97).alias("t"), "id")
    order = [F.col("t").desc_nulls_last(), F.col("id")]
    got = positions_within(df, ["g"], order, partitions=12)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted((r["id"], r["position"]) for r in got.collect()) == sorted(
        (r["id"], r["position"]) for r in want.collect()
    )
