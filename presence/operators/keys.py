"""Dense surrogate keys without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition.  Instead rows are range-partitioned and sorted by the key order,
each row is tagged with its partition and its position inside it, the tagged
rows are checkpointed (so the tags cannot change on recomputation), and each
partition's offset is the count of all rows in earlier partitions.  Only one
count per partition ever reaches a single task, a bound set by the partition
count rather than the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presence.session import checkpoint_dir

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def dense_keys(df: DataFrame, order_by: Sequence[str], name: str = "seq",
               start: int = 1) -> DataFrame:
    """Add ``name`` = position of each row in ``order_by`` order, from ``start``.

    ``order_by`` must be a total order (for example ending in a unique id) for
    the numbering to be repeatable; the numbering never has gaps or repeats.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ordered = df.orderBy(*order_by).withColumn("_tag", F.monotonically_increasing_id())
    tagged = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_tag"), _PARTITION_SHIFT)
    tagged = tagged.withColumn("_part", part).withColumn(
        "_pos", F.col("_tag") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per partition: a size bound set by the partition count.
    numbered = tagged.join(F.broadcast(offsets), "_part")
    seq = F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + F.lit(start)
    return numbered.withColumn(name, seq.cast("long")).drop("_tag", "_part", "_pos", "_offset")
