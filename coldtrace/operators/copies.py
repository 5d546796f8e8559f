"""Rows stored once with a count, and written out again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most copies that one row grows into within one task.
COPIES_PER_BLOCK = 100_000


def repeat_rows(df: DataFrame, count: str, per_block: int = COPIES_PER_BLOCK) -> DataFrame:
    """Repeat each row as often as its column ``count`` says (not at all for 0 or null) and drop that column.

    Large counts are first cut into blocks, and the blocks are dealt out to all
    tasks while they are still single rows, so one much-repeated row does not
    keep one task busy.
    """
    step = F.lit(per_block).cast("long")
    blocks = df.where(F.col(count) > 0).withColumn("_before", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col(count).cast("long") - 1, step)))
    dealt = blocks.repartition(*df.columns, "_before")
    left = F.least(F.col(count) - F.col("_before"), step)
    return dealt.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), left))).drop("_copy", "_before", count)
