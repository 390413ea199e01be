"""Exact order statistics without a global sort.

A global ``row_number`` or an exact ``percentile`` funnels every row through one
task. Instead, items are spread over many ordered buckets; only per-bucket
totals (a table of at most ``groups x buckets`` rows) are ordered as a whole,
and exact positions are resolved inside the buckets that hold a target rank.

* :func:`seeded_order_key` gives every key a pseudo-random but reproducible
  place: ``md5(seed:purpose:key)``, ties broken by the key itself. Its leading
  hex digits are uniform, so they make balanced buckets for free.
* :func:`rank_thresholds` finds, per group, the item at given 1-based ranks;
  :func:`seeded_cuts` then classifies every row by comparing it with those few
  thresholds as literals: a map-only step, no join with row-level data.
* :func:`value_buckets` buckets numeric values at approximate quantiles, so
  :func:`exclusive_prefix_sums` and :func:`exact_quantiles` compute exact
  ranks over skewed, repeated values. Values are first reduced to (value,
  multiplicity) pairs, so a value repeated in a third of all rows is one row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge.scratch import scratch_table

HASH_BUCKET_DIGITS = 3  # 16**3 = 4096 hash buckets
VALUE_BUCKETS = 1024
QUANTILE_ACCURACY = 10_000  # bucket boundaries only; exactness comes from the prefix sums
MAX_THRESHOLD_ROWS = 10_000  # groups x cuts brought to the driver as literals


def seeded_order_key(key: Column | str, seed: int, purpose: str) -> Column:
    """Reproducible pseudo-random sort key of ``key``; independent across ``purpose`` values."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), k.cast("string")))


def _partition(groups: Sequence[str]) -> Window:
    return Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))


def rank_thresholds(
    df: DataFrame,
    key: str,
    seed: int,
    purpose: str,
    cuts: Callable[[Column], dict[str, Column]],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Per group, the (hash, key) pair at each requested 1-based rank of the seeded order.

    ``cuts`` maps the group's row count ``n`` to named target ranks, e.g.
    ``lambda n: {"holdout": F.ceil(n * 0.2)}``. Returns ``group_cols..., cut,
    rank, th_hash, th_key`` for ranks in ``1..n``. ``key`` must be unique
    within a group.
    """
    groups = list(group_cols)
    items = df.select(*groups, F.col(key).alias("_key"), seeded_order_key(key, seed, purpose).alias("_h")).withColumn(
        "_b", F.substring("_h", 1, HASH_BUCKET_DIGITS)
    )
    per_bucket = items.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_w"))
    before = _partition(groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumns(
        {"_start": F.coalesce(F.sum("_w").over(before), F.lit(0)), "_n": F.sum("_w").over(_partition(groups))}
    )
    named = cuts(F.col("_n"))
    exploded = per_bucket.select(
        *groups, "_b", "_start", "_w",
        F.explode(F.array(*[F.struct(F.lit(name).alias("cut"), c.cast("long").alias("rank")) for name, c in named.items()])).alias("_t"),
    ).select(*groups, "_b", "_start", "_w", "_t.cut", "_t.rank")
    located = exploded.where((F.col("_start") < F.col("rank")) & (F.col("rank") <= F.col("_start") + F.col("_w")))

    # Only the buckets holding a target are ordered row by row (about n / 4096 rows each).
    wanted = located.select(*groups, "_b").distinct()
    in_buckets = items.join(F.broadcast(wanted), [*groups, "_b"], "left_semi")
    order = Window.partitionBy(*groups, "_b").orderBy("_h", "_key")
    ranked = in_buckets.withColumn("_rn", F.row_number().over(order))
    return located.join(ranked, [*groups, "_b"]).where(F.col("_start") + F.col("_rn") == F.col("rank")).select(
        *groups, "cut", "rank", F.col("_h").alias("th_hash"), F.col("_key").alias("th_key")
    )


def seeded_cuts(
    df: DataFrame,
    key: str,
    seed: int,
    purpose: str,
    cuts: Callable[[Column], dict[str, Column]],
    group_cols: Sequence[str] = (),
    ranked: DataFrame | None = None,
) -> DataFrame:
    """``df`` with a ``_pass_<cut>`` flag per named cut: the row's seeded rank is within it.

    Ranks are taken among the rows of ``ranked`` (default ``df`` itself). The
    thresholds (one per group and cut) are brought to the driver, at most
    ``MAX_THRESHOLD_ROWS`` of them, and compared as literals, so classifying the
    rows is a projection with no join.
    """
    groups = list(group_cols)
    names = list(cuts(F.lit(0)).keys())
    source = df if ranked is None else ranked
    found = rank_thresholds(source, key, seed, purpose, cuts, groups).limit(MAX_THRESHOLD_ROWS + 1).collect()
    if len(found) > MAX_THRESHOLD_ROWS:
        raise ValueError(f"more than {MAX_THRESHOLD_ROWS} group thresholds; too many groups for seeded cuts")
    me = F.struct(seeded_order_key(key, seed, purpose).alias("h"), F.col(key).cast("string").alias("k"))
    flags = {}
    for name in names:
        cond = F.lit(False)
        for row in (r for r in found if r["cut"] == name):
            th = F.struct(F.lit(row["th_hash"]).alias("h"), F.lit(row["th_key"]).cast("string").alias("k"))
            same_group = F.lit(True)
            for g in groups:
                same_group = same_group & (F.col(g) == F.lit(row[g]))
            cond = cond | (same_group & (me <= th))
        flags[f"_pass_{name}"] = F.coalesce(cond, F.lit(False))
    return df.withColumns(flags)


BOUND_STEP = 32


def _bounds_below(value: F.Column, bounds: F.Column, coarse: F.Column) -> F.Column:
    """How many ascending ``bounds`` lie below ``value``; ``coarse`` holds every 32nd and is searched first."""
    start = F.size(F.filter(coarse, lambda b: b < value)) * BOUND_STEP
    return start + F.size(F.filter(F.slice(bounds, start + 1, BOUND_STEP), lambda b: b < value))


def value_buckets(
    weighted: DataFrame, group_cols: Sequence[str], value_col: str = "value", buckets: int = VALUE_BUCKETS
) -> DataFrame:
    """Add ``_b``: a bucket index, monotone in the value, from approximate quantile boundaries.

    ``weighted`` holds distinct values per group (with a multiplicity column);
    boundaries split the distinct values into about ``buckets`` equal parts.
    With groups, the boundary table (one row per group) is broadcast; without,
    the one boundary array is used as a literal.
    """
    groups = list(group_cols)
    probs = [i / buckets for i in range(1, buckets)]
    approx = F.array_distinct(F.percentile_approx(value_col, probs, QUANTILE_ACCURACY)).alias("_bounds")
    if not groups:
        row = weighted.agg(approx).first()
        found = [float(b) for b in row["_bounds"] or []]
        bounds, coarse = (F.array(*map(F.lit, some)).cast("array<double>") for some in (found, found[BOUND_STEP - 1 :: BOUND_STEP]))
        return weighted.withColumn("_b", _bounds_below(F.col(value_col), bounds, coarse))
    every = F.filter("_bounds", lambda _, i: i % BOUND_STEP == BOUND_STEP - 1)
    table = weighted.groupBy(*groups).agg(approx).withColumn("_coarse", every)
    placed = weighted.join(F.broadcast(table), groups).withColumn("_b", _bounds_below(F.col(value_col), F.col("_bounds"), F.col("_coarse")))
    return placed.drop("_bounds", "_coarse")


def exclusive_prefix_sums(
    bucketed: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], weight_cols: Sequence[str]
) -> DataFrame:
    """Add ``<w>_before`` (sum of ``w`` over rows ordered strictly before) and ``<w>_total`` per group.

    Requires a ``_b`` column monotone in ``order_cols`` (see :func:`value_buckets`)
    and ``order_cols`` unique within a group. Bucket totals are cumulated on a
    small table (groups x buckets rows) that is broadcast back; rows are only
    ordered within their bucket.
    """
    groups = list(group_cols)
    per_bucket = bucketed.groupBy(*groups, "_b").agg(*[F.sum(w).alias(w) for w in weight_cols])
    before = _partition(groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *groups, "_b",
        *[F.coalesce(F.sum(w).over(before), F.lit(0)).alias(f"_off_{w}") for w in weight_cols],
        *[F.sum(w).over(_partition(groups)).alias(f"{w}_total") for w in weight_cols],
    )
    inner = Window.partitionBy(*groups, "_b").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    out = bucketed.join(F.broadcast(offsets), [*groups, "_b"]).withColumns(
        {f"{w}_before": F.col(f"_off_{w}") + F.coalesce(F.sum(w).over(inner), F.lit(0)) for w in weight_cols}
    )
    return out.drop(*[f"_off_{w}" for w in weight_cols])


def distinct_weighted(long_values: DataFrame, group_cols: Sequence[str], value_col: str = "value") -> DataFrame:
    """(group, value, multiplicity ``_w``) for the non-null values: repeats collapse map-side."""
    return (
        long_values.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col)))
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_w"))
    )


def exact_quantiles(
    long_values: DataFrame, group_cols: Sequence[str], probs: dict[str, float], value_col: str = "value"
) -> DataFrame:
    """Exact quantiles per group, interpolated linearly at position ``p * (count - 1)``.

    ``long_values`` has the group columns and a double ``value_col``; NULL and NaN
    are ignored. Returns one row per group with at least one value: ``count``
    and a column per name in ``probs``. Each distinct value knows its rank range
    ``[before, before + w)``; the values at the two ranks around each position
    are picked in one aggregation, with no join back.
    """
    groups = list(group_cols)
    weighted = distinct_weighted(long_values, groups, value_col)
    prefixed = exclusive_prefix_sums(value_buckets(weighted, groups, value_col), groups, [value_col], ["_w"])
    n = F.col("_w_total")
    lo_hit, hi_hit = {}, {}
    for name, p in probs.items():
        pos = (n - 1) * F.lit(float(p))
        for bound, store in ((F.floor(pos), lo_hit), (F.ceil(pos), hi_hit)):
            holds = (F.col("_w_before") <= bound) & (bound < F.col("_w_before") + F.col("_w"))
            store[name] = F.max(F.when(holds, F.col(value_col)))
    aggs = [F.max("_w_total").alias("count")]
    aggs += [lo_hit[q].alias(f"_lo_{q}") for q in probs] + [hi_hit[q].alias(f"_hi_{q}") for q in probs]
    picked = (prefixed.groupBy(*groups) if groups else prefixed.groupBy()).agg(*aggs)
    out = {}
    for name, p in probs.items():
        pos = (F.col("count") - 1) * F.lit(float(p))
        frac = pos - F.floor(pos)
        out[name] = F.col(f"_lo_{name}") + frac * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}"))
    return picked.select(*groups, "count", *[c.alias(q) for q, c in out.items()]).where(F.col("count").isNotNull())


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with its ``place`` from 0 in the given order, which must have no ties.

    The rows are sorted by range partitions and written; only the partitions' sizes
    are added up in one place.
    """
    written = scratch_table(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "ordered_rows")
    rows = written.withColumn("_part", F.shiftright("_id", 33))
    earlier = Window.partitionBy(F.lit(0)).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    shifts = sizes.select("_part", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.shiftleft("_part", 33)).alias("_shift"))
    return rows.join(F.broadcast(shifts), "_part").withColumn("place", F.col("_id") + F.col("_shift")).drop("_id", "_part", "_shift")
