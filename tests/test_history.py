"""Churn labels, subscriber movement, clean usage days and the long profile against DuckDB, and their laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnforge.operators.drift import feature_drift
from churnforge.operators.memberships import churn_labels, membership_history, monthly_movement
from churnforge.operators.relations import rank_correlations
from churnforge.operators.usage_cleanup import clean_days, quarantine
from churnforge.plans import history, profiling
from churnforge.sources.tables import parse_dates, read_source, read_typed
from tests.oracle import assert_same

CASES = [
    (history.build_churn_labels, history.CHURN_LABELS_SQL),
    (history.monthly_subscriber_movement, history.MONTHLY_MOVEMENT_SQL),
    (history.clean_daily_usage, history.CLEAN_DAYS_SQL),
    (profiling.dataset_profile_sections, profiling.DATASET_PROFILE_SECTIONS_SQL),
    (history.build_membership_history, history.MEMBERSHIP_HISTORY_SQL),
    (history.membership_survival, history.MEMBERSHIP_SURVIVAL_SQL),
    (profiling.pairwise_feature_relations, profiling.PAIRWISE_RELATIONS_SQL),
    (profiling.feature_drift_report, profiling.FEATURE_DRIFT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_queries_match_sql(spark, data_root, folder, fn, sql):
    assert_same(fn(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_movement_adds_up_and_ignores_repeats(spark, sf01):
    transactions = read_typed(spark, sf01, "transactions")
    first, last = dt.date(2015, 1, 1), dt.date(2017, 3, 1)
    rows = monthly_movement(transactions, first, last).orderBy("month").collect()
    before = 0
    for r in rows:
        assert r["active"] == before + r["joined"] + r["returned"] - r["lost"]
        before = r["active"]
    assert len(rows) == 27 and monthly_movement(transactions.union(transactions), first, last).orderBy("month").collect() == rows


def test_later_transactions_change_no_label(spark, sf01):
    transactions, month = read_typed(spark, sf01, "transactions"), dt.date(2016, 11, 1)
    late = F.col("transaction_date") > F.lit(dt.date(2016, 12, 30))
    labels = lambda rows: sorted(map(tuple, churn_labels(rows, month).collect()), key=lambda r: r[0])
    assert labels(transactions) == labels(transactions.where(~late)) != []


def test_every_usage_row_is_clean_repeated_or_set_apart(spark, sf01):
    logs = read_source(spark, sf01, "user_logs")
    bad = quarantine(logs)
    assert {r["reason"] for r in bad.select("reason").distinct().collect()} == {"date", "seconds"}
    sound = logs.exceptAll(bad.drop("reason"))
    assert logs.count() == sound.count() + bad.count()
    assert clean_days(logs).agg(F.sum("usage_rows")).first()[0] == sound.distinct().count()


def test_memberships_ignore_repeats_and_begin_again_after_the_grace_period(spark):
    # Payments invented for the test.
    rows = [
        ("a", "20160101", "20160131", 0, 100), ("a", "20160301", "20160331", 0, 100),  # 30 days apart: one membership
        ("a", "20160410", "20160410", 1, 50), ("a", "20160701", "20160731", 0, None),
        ("b", "20160101", "20160401", 0, 10), ("b", "20160201", "20160115", 1, 10),  # cancelled at once
        ("c", "20170301", "20170320", None, 7), ("d", "20160101", None, 0, 7), ("e", "20161301", "20170101", 0, 7),
    ]
    names = "msno string, transaction_date string, membership_expire_date string, is_cancel int, actual_amount_paid int"
    table = parse_dates(spark.createDataFrame(rows, names), "transactions")
    day = dt.date
    expected = [
        ("a", day(2016, 1, 1), day(2016, 4, 10), 63, "cancelled", 200), ("a", day(2016, 7, 1), day(2016, 7, 31), 31, "expired", 0),
        ("b", day(2016, 1, 1), day(2016, 1, 31), 31, "cancelled", 10), ("c", day(2017, 3, 1), day(2017, 3, 20), 20, "open", 7),
    ]
    for given in (table, table.union(table).repartition(7)):
        assert sorted(map(tuple, membership_history(given, day(2017, 3, 31)).collect())) == expected


def test_equal_snapshots_have_no_drift(spark):
    table = spark.createDataFrame([(float(i % 13), i % 3, None) for i in range(50)] + [(None, None, None), (float("nan"), 1, None)], "x double, k int, none double")
    rows = {r["feature"]: r for r in feature_drift(table, table, ["x", "none"], ["k"]).collect()}
    assert len(rows) == 3 and all(r["psi"] == 0 for r in rows.values())
    assert rows["x"]["baseline_missing_pct"] == pytest.approx(200 / 52) and rows["none"]["current_missing_pct"] == 100


def test_rank_correlation_follows_order_only(spark):
    table = spark.createDataFrame([(0, i, i**5, -i, 1, None) for i in range(1, 40)] + [(1, 1, None, 1, 1, None)], "is_churn int, a long, b long, c long, same int, none int")
    rows = {(r["is_churn"], r["first_column"], r["second_column"]): (r["rows"], r["rank_correlation"]) for r in rank_correlations(table, table.columns[1:]).collect()}
    assert len(rows) == 20 and rows[0, "a", "b"] == (39, pytest.approx(1)) and rows[0, "b", "c"] == (39, pytest.approx(-1))
    assert rows[0, "a", "same"] == (39, None) and rows[0, "a", "none"] == rows[1, "a", "b"] == (0, None) and rows[1, "a", "c"] == (1, None)


def test_clean_days_shuffle_once(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/user_logs.parquet")
    plan = clean_days(logs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
