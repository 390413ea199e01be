"""Histogram sort: documents dealt to shards of near-equal bytes with one exchange.

Rows are ordered by a hash of their text, so equal texts are neighbours. Seven
splitters cut that order into eight shards. Each is found by counting: every
pass sums the exact bytes between candidate boundaries across all partitions,
keeps the interval that holds the wanted byte, and probes it more finely. Only
the interval sums (``probes`` per splitter) reach the driver. A group of equal
texts stays whole unless that would leave a shard off its size by more than
``tolerance``; then a second search cuts inside that group, by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnforge.scratch import scratch_table
from churnforge.session import table_path

KEY_MAX = 2**63 - 1
SLOT_BUCKETS = 256


def _find_byte(rows: DataFrame, key: str, wanted: list[int], probes: int) -> list[tuple[int, int, int]]:
    """For each wanted byte offset in ``key`` order: (key holding it, bytes below that key, bytes at it)."""
    found = {w: (0, KEY_MAX, 0, 0) for w in wanted}  # first and last key, bytes below, bytes inside
    while ranges := sorted({(lo, hi) for lo, hi, _, _ in found.values() if lo < hi}):
        bucket = F.lit(None).cast("long")
        for number, (lo, hi) in enumerate(ranges):
            step = (hi - lo) // probes + 1
            probe = F.expr(f"{number * probes}L + ({key} - {lo}L) div {step}L")
            bucket = F.when(F.col(key).between(lo, hi), probe).otherwise(bucket)
        counted = rows.select(bucket.alias("bucket"), key, "size").where("bucket is not null").groupBy("bucket")
        sums = sorted(counted.agg(F.min(key), F.max(key), F.sum("size")).collect())
        for w, (lo, hi, below, _) in found.items():
            if lo < hi:
                number = ranges.index((lo, hi))
                for slot, first, last, inside in sums:
                    if slot // probes == number:
                        found[w] = first, last, below, inside
                        if below + inside > w:
                            break
                        below += inside
    return [(found[w][0], found[w][2], found[w][3]) for w in wanted]


def _splitters(rows: DataFrame, shards: int, tolerance: float, probes: int) -> list[tuple[int, int]]:
    """(text key, row key) of the first row of shards 1, 2, ...; rows compare by both."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    if not total or shards < 2:
        return []
    wanted = [total * i // shards for i in range(1, shards)]
    cuts = []
    for goal, (key, below, inside) in zip(wanted, _find_byte(rows, "text_key", wanted, probes)):
        before, after = goal - below, below + inside - goal
        if min(before, after) > tolerance * total / shards:
            group = rows.where(F.col("text_key") == key)
            row_key, under, own = _find_byte(group, "row_key", [before], probes)[0]
            cuts.append((key, row_key if before - under <= under + own - before else row_key + 1))
        else:
            cuts.append((key, 0) if before <= after else (key + 1, 0))
    return cuts


def balanced_shards(
    docs: DataFrame, shards: int = 8, tolerance: float = 0.01, probes: int = 256, text: str = "text", row_id: str = "doc_id"
) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes of the text plus one), ``shard`` and ``slot``.

    Shards hold near-equal sizes: no splitter misses its byte by more than
    ``tolerance`` of a shard or half the row it falls on. Slots count from 0
    without gaps in every shard. A null text has size 1. Rows that repeat both
    text and id can't be told apart and share a shard. An empty table gives an
    empty result. Existing columns named ``size``, ``shard`` or ``slot`` are replaced.
    """
    doc = F.col("doc")  # the row's own columns stay in a struct, so their names can't clash with ours
    whole = F.coalesce(doc.getField(text), F.lit(""))
    keyed = docs.drop("size", "shard", "slot").select(F.struct("*").alias("doc")).withColumns({
        "size": F.octet_length(whole).cast("long") + 1,
        "text_key": F.shiftrightunsigned(F.xxhash64(whole), 1),
        "row_key": F.shiftrightunsigned(F.xxhash64(F.coalesce(doc.getField(row_id).cast("string"), F.lit(""))), 1),
    })
    rows = scratch_table(keyed.select("size", "text_key", "row_key"), "shard_sizes")
    shard = F.lit(0)
    for key, row_key in _splitters(rows, shards, tolerance, probes):
        past = (F.col("text_key") > key) | ((F.col("text_key") == key) & (F.col("row_key") >= row_key))
        shard = shard + past.cast("int")
    # Slots: rows are numbered inside small buckets of a shard, which start where the ones before them end.
    bucket = F.pmod(F.col("row_key"), F.lit(SLOT_BUCKETS)).cast("int")
    counts = rows.groupBy(shard.alias("shard"), bucket.alias("slot_bucket")).count()
    before = Window.partitionBy("shard").orderBy("slot_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "slot_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "slot_bucket").orderBy("row_key", "text_key")
    dealt = keyed.withColumns({"shard": shard, "slot_bucket": bucket}).withColumn("slot", F.row_number().over(inside))
    return (
        dealt.join(F.broadcast(starts), ["shard", "slot_bucket"])  # at most shards x SLOT_BUCKETS rows
        .withColumn("slot", F.col("start") + F.col("slot") - 1)
        .select("doc.*", "size", "shard", "slot")
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard of eight with near-equal bytes, its slot there, and a checksum of its text."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    dealt = balanced_shards(docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
