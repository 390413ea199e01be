"""Jobs over the payment and usage history: churn labels, subscriber movement, clean usage days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnforge.operators import memberships, usage_cleanup
from churnforge.operators.dataset import distinct_members
from churnforge.plans.common import output_dir, sources, write_and_reload
from churnforge.plans.sql_common import with_sources
from churnforge.sources.tables import read_typed

LABEL_MONTH = dt.date(2017, 2, 1)
FIRST_MONTH, LAST_MONTH = dt.date(2015, 1, 1), dt.date(2017, 3, 1)
OBSERVED_UNTIL = dt.date(2017, 3, 31)

CHURN_LABELS_SQL = with_sources("""
, current AS (
  SELECT msno, membership_expire_date AS expire_date FROM tx WHERE transaction_date < DATE '2017-02-01'
  QUALIFY row_number() OVER (PARTITION BY msno ORDER BY transaction_date DESC, membership_expire_date DESC NULLS LAST) = 1
)
SELECT c.msno, c.expire_date, min(r.transaction_date) AS renewal_date, (min(r.transaction_date) IS NULL)::INT AS is_churn
FROM current c LEFT JOIN tx r ON r.msno = c.msno AND coalesce(r.is_cancel, 0) = 0 AND r.membership_expire_date > c.expire_date
  AND r.transaction_date BETWEEN DATE '2017-02-01' AND c.expire_date + 30
WHERE c.expire_date BETWEEN DATE '2017-02-01' AND DATE '2017-02-28' GROUP BY ALL
""")

MONTHLY_MOVEMENT_SQL = with_sources("""
, months AS (SELECT unnest(generate_series(DATE '2015-01-01', DATE '2017-03-01', INTERVAL 1 MONTH))::DATE AS month),
standing AS (
  SELECT month, msno, membership_expire_date >= last_day(month) AS active FROM months JOIN tx ON transaction_date <= last_day(month)
  QUALIFY row_number() OVER (PARTITION BY month, msno ORDER BY transaction_date DESC, membership_expire_date DESC NULLS LAST) = 1
),
present AS (SELECT month, msno, lag(month) OVER w AS before, lead(month) OVER w AS after FROM standing WHERE active
  WINDOW w AS (PARTITION BY msno ORDER BY month)),
came AS (SELECT month, count(*) AS active, count(*) FILTER (WHERE before IS NULL) AS joined,
  count(*) FILTER (WHERE before < month - INTERVAL 1 MONTH) AS returned FROM present GROUP BY month),
went AS (SELECT (month + INTERVAL 1 MONTH)::DATE AS month, count(*) AS lost FROM present
  WHERE after IS NULL OR after > month + INTERVAL 1 MONTH GROUP BY month)
SELECT month, coalesce(active, 0) AS active, coalesce(joined, 0) AS joined, coalesce(returned, 0) AS returned, coalesce(lost, 0) AS lost,
  coalesce(lost, 0) * 100.0::DOUBLE / nullif(lag(coalesce(active, 0)) OVER (ORDER BY month), 0) AS lost_pct
FROM months LEFT JOIN came USING (month) LEFT JOIN went USING (month)
""")

CLEAN_DAYS_SQL = """
SELECT msno, try_strptime(date, '%Y%m%d')::DATE AS date, count(*) AS usage_rows, sum(num_25)::BIGINT AS num_25, sum(num_50)::BIGINT AS num_50,
  sum(num_75)::BIGINT AS num_75, sum(num_985)::BIGINT AS num_985, sum(num_100)::BIGINT AS num_100, sum(num_unq)::BIGINT AS num_unq, sum(total_secs) AS total_secs
FROM (SELECT DISTINCT * FROM user_logs) WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
  AND (total_secs IS NULL OR total_secs BETWEEN 0 AND 86400) GROUP BY ALL
"""

MEMBERSHIPS_SQL = with_sources("""
, payments AS (SELECT DISTINCT * FROM tx WHERE transaction_date <= DATE '2017-03-31'),
dated AS (SELECT msno, transaction_date AS since, membership_expire_date AS expires, is_cancel FROM payments
  QUALIFY row_number() OVER (PARTITION BY msno, transaction_date ORDER BY membership_expire_date DESC NULLS LAST, is_cancel DESC NULLS LAST) = 1),
every_day AS (SELECT msno, unnest(generate_series(min(since), DATE '2017-03-31', INTERVAL 1 DAY))::DATE AS day FROM dated GROUP BY msno),
standing AS (SELECT e.msno, e.day, d.expires, d.is_cancel FROM every_day e ASOF JOIN dated d ON e.msno = d.msno AND e.day >= d.since),
member_day AS (SELECT msno, day, day - lag(day) OVER (PARTITION BY msno ORDER BY day) AS gap FROM standing WHERE expires >= day),
counted AS (SELECT msno, day, count(*) FILTER (WHERE gap IS NULL OR gap > 30) OVER (PARTITION BY msno ORDER BY day) AS membership FROM member_day),
spans AS (SELECT msno, min(day) AS start_date, max(day) AS end_date, count(*)::INT AS member_days FROM counted GROUP BY msno, membership)
""")

MEMBERSHIP_HISTORY_SQL = MEMBERSHIPS_SQL + """
SELECT s.*, CASE WHEN end_date + 30 > DATE '2017-03-31' THEN 'open' WHEN n.is_cancel = 1 THEN 'cancelled' ELSE 'expired' END AS outcome,
  (SELECT coalesce(sum(actual_amount_paid), 0)::BIGINT FROM payments p
   WHERE p.msno = s.msno AND coalesce(p.is_cancel, 0) = 0 AND p.transaction_date BETWEEN s.start_date AND s.end_date) AS paid
FROM spans s LEFT JOIN standing n ON n.msno = s.msno AND n.day = s.end_date + 1
"""

MEMBERSHIP_SURVIVAL_SQL = MEMBERSHIPS_SQL + """,
lengths AS (SELECT registered_via, end_date - start_date + 1 AS days, end_date + 30 <= DATE '2017-03-31' AS ended FROM spans LEFT JOIN mem USING (msno)),
steps AS (SELECT registered_via, days::INT AS days, count(*) AS ended FROM lengths WHERE ended GROUP BY ALL),
risk AS (SELECT s.registered_via, s.days, (SELECT count(*) FROM lengths l
  WHERE l.registered_via IS NOT DISTINCT FROM s.registered_via AND l.days >= s.days) AS at_risk, s.ended FROM steps s)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY registered_via ORDER BY days) AS survival FROM risk
"""


def build_churn_labels(spark: SparkSession, source_dir: str, month: dt.date = LABEL_MONTH) -> DataFrame:
    """Churn labels of the memberships that expire in ``month``, written in place of that month's earlier labels."""
    transactions = read_typed(spark, source_dir, "transactions")
    return write_and_reload(memberships.churn_labels(transactions, month), output_dir(spark, source_dir, "churn_labels", f"{month:%Y-%m}"))


def monthly_subscriber_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscribers active at each month's end, and how many joined, returned or were lost since the month before."""
    return memberships.monthly_movement(read_typed(spark, source_dir, "transactions"), FIRST_MONTH, LAST_MONTH)


def clean_daily_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean usage days and, beside them, the quarantined rows with their reasons; return the days."""
    logs = sources(spark, source_dir, "user_logs")["user_logs"]
    write_and_reload(usage_cleanup.quarantine(logs), output_dir(spark, source_dir, "daily_usage", "quarantine"))
    return write_and_reload(usage_cleanup.clean_days(logs), output_dir(spark, source_dir, "daily_usage", "days"))


def build_membership_history(spark: SparkSession, source_dir: str, until: dt.date = OBSERVED_UNTIL) -> DataFrame:
    """Every subscriber's memberships as known on ``until``, written in place of earlier ones."""
    history = memberships.membership_history(read_typed(spark, source_dir, "transactions"), until)
    return write_and_reload(history, output_dir(spark, source_dir, "membership_history"))


def membership_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long memberships last, by registration channel, with those still running taken into account."""
    members = distinct_members(sources(spark, source_dir, "members")["members"])
    return memberships.membership_survival(build_membership_history(spark, source_dir), members)
