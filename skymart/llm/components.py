"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.sources.tables import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every id in ``edges`` (two long columns ``a``, ``b``).

    Alternates two steps until nothing changes: every id links its larger neighbours, then
    its smaller ones, to the smallest id it knows. Components collapse to stars in a number
    of rounds that grows with the logarithm of their width. Ids with many links are
    aggregated before each shuffle; each round is written to the shared working folder.
    """
    spark, folder = edges.sparkSession, new_work_dir(edges.sparkSession, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema("a long, b long").parquet(f"{folder}/{name}")

    def digest(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # Edges point from the larger id a to the smaller id b.
    now = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "start")
    before, step = digest(now), 0
    while before[0]:
        step += 1
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        large = written(large, f"large-{step}")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        now = written(small, f"small-{step}")
        after = digest(now)
        if after == before:
            break
        before = after
    stars = now.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(now.select("b", "b").distinct())
