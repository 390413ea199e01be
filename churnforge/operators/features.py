"""Feature engineering and cleaning on the model dataset: prices, discounts, tenure and age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.functions.rules import (
    AGE_CAP,
    CUTOFF_DATE,
    capped_age,
    discount_flag,
    price_discount,
    repaired_list_price,
    tenure_days,
)
from churnforge.sources.tables import KEY

ENGINEERED_COLUMNS = ["price_discount", "is_discount", "cut_off_date", "num_days_as_member"]


def engineer_features(dataset: DataFrame, cutoff: dt.date = CUTOFF_DATE) -> DataFrame:
    """Repair list prices below the amount paid, then add discount, flag, cutoff and tenure.

    One projection: Catalyst collapses it into the scan's whole-stage codegen span.
    """
    repaired = dataset.withColumn("plan_list_price", repaired_list_price())
    return repaired.withColumns(
        {
            "price_discount": price_discount(),
            "is_discount": discount_flag(price_discount()),
            "cut_off_date": F.lit(cutoff),
            "num_days_as_member": tenure_days("registration_init_time", cutoff),
        }
    )


def clean_age(dataset: DataFrame, cap: int = AGE_CAP) -> DataFrame:
    """``bd`` made non-negative and capped at ``cap``; missing stays missing."""
    return dataset.withColumn("bd", capped_age("bd", cap))


def price_repair(dataset: DataFrame) -> DataFrame:
    """List price raised to the amount paid where it was below; discount recomputed."""
    listed, paid = F.col("plan_list_price"), F.col("actual_amount_paid")
    return dataset.select(
        KEY,
        repaired_list_price().alias("plan_list_price"),
        paid.alias("actual_amount_paid"),
        price_discount(repaired_list_price(), paid).alias("price_discount"),
        F.coalesce(paid > listed, F.lit(False)).alias("repaired"),
    )


def patch_list_prices(dataset: DataFrame, fixes: DataFrame) -> DataFrame:
    """Overwrite list prices from a table of corrections keyed by subscriber.

    Corrections for keys outside the dataset have no effect. Adaptive execution
    broadcasts the corrections when their measured size is small.
    """
    patches = fixes.select(KEY, F.col("plan_list_price").alias("_fixed_price")).dropDuplicates([KEY])
    joined = dataset.join(patches, KEY, "left")
    patched = F.col("_fixed_price").isNotNull()
    price = F.when(patched, F.col("_fixed_price")).otherwise(F.col("plan_list_price"))
    return joined.select(
        KEY,
        price.alias("plan_list_price"),
        F.col("actual_amount_paid"),
        price_discount(price, "actual_amount_paid").alias("price_discount"),
        patched.alias("patched"),
    )


def discount_features(latest: DataFrame) -> DataFrame:
    """Unrepaired discount and its flag from a latest-transaction table."""
    return latest.select(KEY, price_discount().alias("price_discount"), discount_flag(price_discount()).alias("is_discount"))


def negative_discounts(dataset: DataFrame) -> DataFrame:
    """Rows whose list price lies below the amount paid, before any repair."""
    return dataset.select(
        KEY, "plan_list_price", "actual_amount_paid", price_discount().alias("price_discount")
    ).where(F.col("price_discount") < 0)
