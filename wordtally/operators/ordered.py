"""Running aggregates over a global order without funnelling rows through one task.

An unpartitioned window puts every row in one task. Here the rows are range-partitioned
by the ordering key instead; each task computes the running value within its partition,
and the value carried in from earlier partitions comes from a table with one row per
partition, whose broadcast is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.workspace import materialize


def max_before(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """For each distinct ``key``: the max of ``value`` over rows with a strictly smaller
    key (null when there is none). Returns key, name."""
    per_key = df.groupBy(key).agg(F.max(value).alias("_m"))
    tagged = materialize(
        per_key.orderBy(F.col(key).asc()).select(key, "_m", F.spark_partition_id().alias("_part"))
    )
    earlier = Window.partitionBy("_part").orderBy(F.col(key).asc()).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.max("_m").over(earlier))
    part_max = tagged.groupBy("_part").agg(F.max("_m").alias("_pm"))
    before_part = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = part_max.select("_part", F.max("_pm").over(before_part).alias("_carried"))
    return local.join(F.broadcast(carried), "_part").select(
        key, F.greatest("_local", "_carried").alias(name)
    )
