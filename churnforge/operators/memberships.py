"""Memberships read from the payment history: who is active when, and who churns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.sources.tables import KEY


def daily_expiry(transactions: DataFrame) -> DataFrame:
    """(msno, transaction_date, expire_date): the latest expiry that each subscriber's transactions of a day set.

    Rows without a valid transaction date are left out. Repeated rows and accounts
    with many rows a day collapse here, before anything is ordered or joined.
    """
    dated = transactions.where(F.col("transaction_date").isNotNull())
    return dated.groupBy(KEY, "transaction_date").agg(F.max("membership_expire_date").alias("expire_date"))


def monthly_movement(transactions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row a month from ``first`` to ``last`` (first days of months): active, joined, returned and lost subscribers.

    A subscriber's latest transaction holds until its next one, so each is valid
    for an interval that its expiry may end earlier. The month's ends inside the
    intervals are the months in which the subscriber is active.
    """
    count = (last.year - first.year) * 12 + last.month - first.month + 1
    number = lambda date: (F.year(date) - first.year) * 12 + F.month(date) - first.month
    following = F.lead("transaction_date").over(Window.partitionBy(KEY).orderBy("transaction_date"))
    held = daily_expiry(transactions).withColumn("following", following)
    valid = held.where("expire_date is not null").withColumn("until", F.least("expire_date", F.date_sub("following", 1)))
    until = F.col("until")
    begin = F.greatest(number("transaction_date"), F.lit(0))
    end = F.least(F.when(until == F.last_day(until), number(until)).otherwise(number(until) - 1), F.lit(count - 1))
    spans = valid.select(KEY, begin.alias("begin"), end.alias("end")).where("begin <= end")
    active = spans.select(KEY, F.explode(F.sequence("begin", "end")).alias("month"))

    own = Window.partitionBy(KEY).orderBy("month")
    before, after = F.lag("month").over(own), F.lead("month").over(own)
    steps = active.select("month", before.alias("before"), after.alias("after"))
    one = lambda condition: F.when(condition, 1).otherwise(0)
    here = F.struct("month", F.lit(1).alias("active"), one(F.col("before").isNull()).alias("joined"),
                    one(F.col("before") < F.col("month") - 1).alias("returned"), F.lit(0).alias("lost"))
    gone = F.struct((F.col("month") + 1).alias("month"), F.lit(0).alias("active"), F.lit(0).alias("joined"), F.lit(0).alias("returned"),
                    one(F.col("after").isNull() | (F.col("after") > F.col("month") + 1)).alias("lost"))
    sums = steps.select(F.inline(F.array(here, gone))).groupBy("month").agg(*[F.sum(c).alias(c) for c in ("active", "joined", "returned", "lost")])
    months = transactions.sparkSession.range(count).select(F.col("id").cast("int").alias("month"))
    counts = months.join(sums, "month", "left").na.fill(0)
    previous = F.lag("active").over(Window.partitionBy(F.lit(0)).orderBy("month"))  # one row a month
    return counts.withColumn("previous", previous).select(
        F.add_months(F.lit(first), F.col("month")).alias("month"), "active", "joined", "returned", "lost",
        F.try_divide(F.col("lost") * F.lit(100.0), "previous").alias("lost_pct"),
    )


def churn_labels(transactions: DataFrame, month: dt.date, grace_days: int = 30) -> DataFrame:
    """(msno, expire_date, renewal_date, is_churn) of every membership that expires in ``month`` (its first day).

    The membership is what was known before the month began. It churns unless a
    transaction that isn't a cancellation extends it between the month's first day
    and ``grace_days`` after its expiry.
    """
    end = F.last_day(F.lit(month))
    known = transactions.where(F.col("transaction_date") < F.lit(month))
    latest = known.groupBy(KEY).agg(F.max(F.struct("transaction_date", "membership_expire_date"))["membership_expire_date"].alias("expire_date"))
    expiring = latest.where(F.col("expire_date").between(F.lit(month), end))
    paid = transactions.where((F.coalesce("is_cancel", F.lit(0)) == 0) & F.col("transaction_date").between(F.lit(month), F.date_add(end, grace_days)))
    renewals = daily_expiry(paid).withColumnRenamed("expire_date", "extended_to")
    in_time = (F.col("transaction_date") <= F.date_add("expire_date", grace_days)) & (F.col("extended_to") > F.col("expire_date"))
    joined = expiring.join(renewals, KEY, "left").groupBy(KEY, "expire_date").agg(F.min(F.when(in_time, F.col("transaction_date"))).alias("renewal_date"))
    return joined.withColumn("is_churn", F.col("renewal_date").isNull().cast("int"))


def membership_history(transactions: DataFrame, until: dt.date, grace_days: int = 30) -> DataFrame:
    """One row for each membership of a subscriber: its days, how it ended and what was paid, as known on ``until``.

    A subscriber is a member on the days that its latest transaction so far covers.
    Member days at most ``grace_days`` apart belong to one membership. It is 'open' if
    it could still go on after ``until``, else 'cancelled' or 'expired' by the latest
    transaction on the day after its end. Cancellations add nothing to ``paid``, and
    repeated rows count once.
    """
    known = transactions.where(F.col("transaction_date") <= F.lit(until)).distinct()
    payment = F.when(F.coalesce("is_cancel", F.lit(0)) == 0, F.col("actual_amount_paid"))
    daily = known.groupBy(KEY, "transaction_date").agg(
        F.max(F.struct("membership_expire_date", "is_cancel")).alias("latest"), F.coalesce(F.sum(payment), F.lit(0)).alias("paid")
    )
    own = Window.partitionBy(KEY).orderBy("transaction_date")
    following, begin = F.lead("transaction_date").over(own), F.col("transaction_date")
    last_day = F.least("latest.membership_expire_date", F.date_sub(following, 1), F.lit(until))
    covered = F.col("latest.membership_expire_date") >= begin
    after = F.when(following == F.date_add("last_day", 1), F.lead("latest.is_cancel").over(own)).otherwise(F.col("latest.is_cancel"))
    held = daily.withColumn("last_day", F.when(covered, last_day)).withColumn("cancelled", after)

    earlier = F.max("last_day").over(own.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.col("last_day").isNotNull() & F.coalesce(F.datediff(begin, earlier) > grace_days, F.lit(True))
    numbered = held.withColumn("starts", starts.cast("int")).withColumn("membership", F.sum("starts").over(own))
    ended = numbered.withColumn("end_date", F.max("last_day").over(Window.partitionBy(KEY, "membership")))
    inside = ended.where((F.col("membership") > 0) & (begin <= F.col("end_date")))  # payments between memberships belong to none
    days = F.datediff("last_day", begin) + 1
    found = inside.groupBy(KEY, "membership", "end_date").agg(
        F.min(begin).alias("start_date"), F.sum(days).cast("int").alias("member_days"), F.sum("paid").alias("paid"),
        F.max_by(F.struct("cancelled"), F.when(F.col("last_day").isNotNull(), begin))["cancelled"].alias("cancelled"),
    )
    is_open = F.date_add("end_date", grace_days) > F.lit(until)
    outcome = F.when(is_open, "open").when(F.col("cancelled") == 1, "cancelled").otherwise("expired")
    return found.select(KEY, "start_date", "end_date", "member_days", outcome.alias("outcome"), "paid")


def membership_survival(history: DataFrame, members: DataFrame) -> DataFrame:
    """Per registration channel, the share of memberships that outlast each length at which one ended.

    This is the product-limit estimate: an open membership counts as at risk up to its
    length so far. ``members`` has one row for each subscriber; subscribers without a
    row or a channel form the null group.
    """
    length = F.datediff("end_date", "start_date") + 1
    ended = F.count_if(F.col("outcome") != "open").alias("ended")
    known = history.join(members.select(KEY, "registered_via"), KEY, "left")
    lengths = known.groupBy("registered_via", length.alias("days")).agg(F.count(F.lit(1)).alias("memberships"), ended)
    channel = Window.partitionBy("registered_via")  # one row a length
    at_risk = lengths.withColumn("at_risk", F.sum("memberships").over(channel.orderBy(F.desc("days")))).where("ended > 0")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(channel.orderBy("days"))
    return at_risk.select("registered_via", "days", "at_risk", "ended", survival.alias("survival"))
