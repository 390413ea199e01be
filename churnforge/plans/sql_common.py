"""Reference SQL fragments (DuckDB dialect) shared by the query oracles.

Each fragment is a chain of CTEs over views named like the source tables.
The full statements live beside the query code that they check.
"""

# yyyyMMdd text -> DATE, NULL unless exactly eight digits forming a real date.
TYPED_SOURCES_SQL = """
tx AS (
  SELECT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}') THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS transaction_date,
         CASE WHEN regexp_full_match(membership_expire_date, '[0-9]{8}') THEN try_strptime(membership_expire_date, '%Y%m%d')::DATE END AS membership_expire_date,
         is_cancel
  FROM transactions
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY msno ORDER BY
      transaction_date DESC NULLS LAST, membership_expire_date DESC NULLS LAST, is_cancel DESC NULLS LAST,
      payment_method_id DESC NULLS LAST, payment_plan_days DESC NULLS LAST, plan_list_price DESC NULLS LAST,
      actual_amount_paid DESC NULLS LAST, is_auto_renew DESC NULLS LAST) AS rn
    FROM tx) WHERE rn = 1
),
latest_as_of AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY msno ORDER BY
      transaction_date DESC NULLS LAST, membership_expire_date DESC NULLS LAST, is_cancel DESC NULLS LAST,
      payment_method_id DESC NULLS LAST, payment_plan_days DESC NULLS LAST, plan_list_price DESC NULLS LAST,
      actual_amount_paid DESC NULLS LAST, is_auto_renew DESC NULLS LAST) AS rn
    FROM tx WHERE transaction_date <= DATE '2017-02-28') WHERE rn = 1
),
mem AS (
  SELECT DISTINCT msno, city, bd, gender, registered_via,
         CASE WHEN regexp_full_match(registration_init_time, '[0-9]{8}') THEN try_strptime(registration_init_time, '%Y%m%d')::DATE END AS registration_init_time
  FROM members
),
logs AS (
  SELECT msno, num_25, num_50, num_75, num_985, num_100, num_unq, total_secs,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE END AS d
  FROM user_logs
),
usage AS (
  SELECT msno, avg(num_25) AS avg_num_25, avg(num_50) AS avg_num_50, avg(num_75) AS avg_num_75,
         avg(num_985) AS avg_num_985, avg(num_100) AS avg_num_100, avg(num_unq) AS avg_num_unq,
         avg(total_secs) AS avg_total_secs, count(num_25) AS number_of_days_used
  FROM logs WHERE d BETWEEN DATE '2017-01-30' AND DATE '2017-02-28' GROUP BY msno
),
model AS (
  SELECT t.msno, t.is_churn, m.city, m.bd, m.gender, m.registered_via, m.registration_init_time,
         l.payment_method_id, l.payment_plan_days, l.plan_list_price, l.actual_amount_paid, l.is_auto_renew,
         l.transaction_date, l.membership_expire_date, l.is_cancel,
         u.avg_num_25, u.avg_num_50, u.avg_num_75, u.avg_num_985, u.avg_num_100, u.avg_num_unq, u.avg_total_secs,
         u.number_of_days_used
  FROM train t LEFT JOIN mem m USING (msno) LEFT JOIN latest l USING (msno) LEFT JOIN usage u USING (msno)
),
engineered AS (
  SELECT * REPLACE (CASE WHEN actual_amount_paid > plan_list_price THEN actual_amount_paid ELSE plan_list_price END AS plan_list_price)
  FROM model
),
features AS (
  SELECT *, plan_list_price - actual_amount_paid AS price_discount,
         CASE WHEN plan_list_price - actual_amount_paid > 0 THEN 1 ELSE 0 END AS is_discount,
         DATE '2017-02-28' AS cut_off_date,
         CAST(DATE '2017-02-28' - registration_init_time AS INTEGER) AS num_days_as_member
  FROM engineered
),
cleaned AS (
  SELECT * REPLACE (CASE WHEN abs(bd) > 75 THEN 75 ELSE abs(bd) END AS bd) FROM features
),
split_rows AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY md5('10:holdout:' || msno), msno) <= ceil(0.2 * count(*) OVER ())
                 THEN 'validation' ELSE 'train' END AS split
  FROM cleaned
),
negatives_ranked AS (
  SELECT msno, row_number() OVER (ORDER BY md5('10:downsample:' || msno), msno) AS rn, count(*) OVER () AS n0
  FROM split_rows WHERE split = 'train' AND is_churn = 0
),
kept_rows AS (
  SELECT s.*, (s.split = 'train' AND (s.is_churn <> 0 OR n.rn <= floor(0.3 * n.n0))) AS kept
  FROM split_rows s LEFT JOIN negatives_ranked n USING (msno)
)
"""


def with_sources(select_sql: str) -> str:
    """A full statement: the shared CTEs, then ``select_sql``."""
    return "WITH " + TYPED_SOURCES_SQL.strip() + "\n" + select_sql.strip()
