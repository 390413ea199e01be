"""Telling chosen rows of a large table from the others without moving the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.scratch import scratch_table


def flag_rows(numbered: DataFrame, chosen: DataFrame) -> DataFrame:
    """``numbered`` with a boolean ``chosen``: whether its ``row`` stands in the table ``chosen`` (row).

    The chosen numbers become bitmaps, a bit for each row, and are written. Their
    size then tells Spark whether it can send them to every task; a larger set is
    joined by shuffle. Numbers should lie close together, as those of
    ``monotonically_increasing_id`` do within a partition.
    """
    group, place = F.bitmap_bucket_number("row"), F.bitmap_bit_position("row")
    sets = chosen.groupBy(group.alias("row_group")).agg(F.bitmap_construct_agg(place).alias("members"))
    sets = scratch_table(sets, "row_sets")
    octet = F.conv(F.hex(F.substring("members", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    member = F.expr("shiftright(row_octet, cast(row_place % 8 as int)) & 1") == 1
    joined = numbered.withColumn("row_group", group).join(sets, "row_group", "left")
    flagged = joined.withColumns({"row_octet": octet, "row_place": place}).withColumn("chosen", F.coalesce(member, F.lit(False)))
    return flagged.drop("row_group", "members", "row_octet", "row_place")
