"""Streams (arrival order, repeats, late and malformed rows, restart) and CSV ingest, on rows built here."""

import datetime as dt
import os
import tempfile

from churnforge.operators import dataset as ds
from churnforge.sources.csv import read_source_csv, read_written_csv, source_malformed_counts, write_csv
from churnforge.sources.tables import TRAIN_SCHEMA, TRANSACTIONS_SCHEMA, USER_LOGS_SCHEMA
from churnforge.streaming.transaction_upsert import current_latest_transactions, transaction_upsert_stream
from churnforge.streaming.usage_means import current_usage_means, usage_means_stream

LOG_BATCHES = [
    [
        ("a", "20170130", 2, 0, 0, 0, 10, 12, 2400.5),
        ("a", "20170228", 4, 2, 0, 0, 20, 22, 4800.5),
        ("b", "20170210", None, 1, 1, 1, 5, 8, 1200.0),
    ],
    [
        ("a", "20170228", 4, 2, 0, 0, 20, 22, 4800.5),  # an exact repeat counts again
        ("a", "20170129", 100, 0, 0, 0, 0, 100, 900.0),  # outside the window
        ("b", "20170231", 9, 9, 9, 9, 9, 9, 9.0),  # impossible date
        ("z", "20170210", 1, 1, 1, 1, 1, 1, 1.0),  # not labelled
    ],
    [
        ("b", "20170201", 3, 1, 1, 1, 5, 8, 100.0),  # an old day arriving late
        ("a", "2017-02-10", 5, 5, 5, 5, 5, 5, 5.0),  # ISO text is not a valid export date
    ],
]


def _stream_round(spark, rows_by_batch, schema, start):
    root = tempfile.mkdtemp(prefix="stream-test-")
    inbox, table, ckpt = (os.path.join(root, p) for p in ("inbox", "table", "checkpoint"))
    for i, rows in enumerate(rows_by_batch):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)
        if i in (0, len(rows_by_batch) - 1):  # stop after the first arrival, resume at the end
            start(inbox, table, ckpt).awaitTermination()
    return table


def test_usage_stream_equals_batch(spark):
    train = spark.createDataFrame([("a", 0), ("b", 1), ("c", 0)], TRAIN_SCHEMA)
    table = _stream_round(
        spark, LOG_BATCHES, USER_LOGS_SCHEMA, lambda i, t, c: usage_means_stream(spark, i, train, t, c)
    )
    got = {r["msno"]: r.asDict() for r in current_usage_means(spark, table).collect()}
    all_rows = spark.createDataFrame([r for b in LOG_BATCHES for r in b], USER_LOGS_SCHEMA)
    want = {r["msno"]: r.asDict() for r in ds.cohort_usage_means(train, all_rows).collect()}
    assert got == want
    assert set(got) == {"a", "b"} and got["a"]["number_of_days_used"] == 3 and got["b"]["number_of_days_used"] == 1


def test_many_small_files_are_one_batch(spark):
    train = spark.createDataFrame([("a", 0)], TRAIN_SCHEMA)
    inbox, table, ckpt = (os.path.join(tempfile.mkdtemp(prefix="stream-test-"), p) for p in ("inbox", "table", "checkpoint"))
    logs = spark.sparkContext.parallelize([("a", "20170210", 2, 0, 0, 0, 10, 12, 2400.5)] * 120, 120)
    spark.createDataFrame(logs, USER_LOGS_SCHEMA).write.parquet(inbox)
    assert len([f for f in os.listdir(inbox) if f.endswith(".parquet")]) > 100
    usage_means_stream(spark, inbox, train, table, ckpt).awaitTermination()
    assert [f for f in os.listdir(table) if f.startswith("epoch=")] == ["epoch=0"]
    assert current_usage_means(spark, table).first()["number_of_days_used"] == 120


def test_transaction_upsert_order_independent(spark):
    rows = [
        ("a", 41, 30, 149, 149, 1, "20170101", "20170131", 0),
        ("a", 41, 30, 149, 129, 1, "20170201", "20170303", 0),
        ("b", 38, 30, 149, 149, 1, "20170210", "20170312", 0),
        ("b", 38, 30, 149, 149, 1, "20170210", "20170210", 1),
        ("b", 38, 30, 149, 149, 1, "20170210", "20170210", 1),
        ("c", 40, 30, None, 149, 0, "junk", "20170317", 0),
        ("c", 40, 30, 0, 149, 0, "20161231", None, 0),
    ]
    forward = _stream_round(
        spark, [rows[:3], rows[3:5], rows[5:]], TRANSACTIONS_SCHEMA, lambda i, t, c: transaction_upsert_stream(spark, i, t, c)
    )
    backward = _stream_round(
        spark, [rows[5:], rows[3:5], rows[:3]], TRANSACTIONS_SCHEMA, lambda i, t, c: transaction_upsert_stream(spark, i, t, c)
    )
    a = sorted(map(tuple, current_latest_transactions(spark, forward).collect()))
    b = sorted(map(tuple, current_latest_transactions(spark, backward).collect()))
    batch = sorted(map(tuple, ds.latest_transactions(spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)).collect()))
    assert a == b == batch
    latest = {r[0]: r for r in a}
    assert str(latest["a"][7]) == "2017-03-03" and latest["c"][3] == 0


def test_csv_ingest_turns_malformed_values_into_nulls(spark, tmp_path):
    # Made-up export text with deliberately malformed values.
    text = "\n".join(
        [
            "msno,date,num_25,num_50,num_75,num_985,num_100,num_unq,total_secs",
            "a,20170228,1,2,3,4,5,6,100.5",
            "b,20170231,x,,3 ,4,5,6,-9.2E15",
            '"c,d",2017-02-28,1,2,3,4,5,99999999999,abc',
            "a,20170228,1,2,3,4,5,6,100.5",
        ]
    )
    path = tmp_path / "logs.csv"
    path.write_text(text + "\n")
    rows = read_source_csv(spark, str(path), "user_logs").collect()
    assert len(rows) == 4
    b = [r for r in rows if r["msno"] == "b"][0]
    assert b["date"] is None and b["num_25"] is None and b["num_50"] is None and b["num_75"] == 3 and b["total_secs"] == -9.2e15
    c = [r for r in rows if r["msno"] == "c,d"][0]
    assert c["date"] is None and c["num_unq"] is None and c["total_secs"] is None
    counts = {r["column_name"]: r["malformed_values"] for r in source_malformed_counts(spark, str(path), "user_logs").collect()}
    assert counts["date"] == 2 and counts["num_25"] == 1 and counts["num_unq"] == 1 and counts["total_secs"] == 1
    assert counts["num_50"] == 0


def test_read_csv_declared_or_inferred(spark, tmp_path):
    from churnforge.sources.csv import read_csv

    path = tmp_path / "small.csv"
    path.write_text("a,b\n1,x\n2,y\n")
    inferred = read_csv(spark, str(path))
    assert dict(inferred.dtypes) == {"a": "int", "b": "string"}
    declared = read_csv(spark, str(path), TRAIN_SCHEMA)
    assert declared.columns == ["msno", "is_churn"] and declared.count() == 2


def test_keyed_table_compaction(spark, tmp_path):
    from churnforge.streaming.keyed_table import compact, epoch_writer

    table = str(tmp_path / "table")
    write = epoch_writer(table)
    write(spark.createDataFrame([("a", 1.0), ("b", 2.0)], "msno string, v double"), 0)
    write(spark.createDataFrame([("a", 3.0)], "msno string, v double"), 1)
    write(spark.createDataFrame([("a", 3.0)], "msno string, v double"), 1)  # a replayed batch changes nothing
    out = compact(spark, table, "msno", ["v"], str(tmp_path / "compact"))
    assert sorted(map(tuple, out.collect())) == [("a", 3.0), ("b", 2.0)]


def test_csv_text_comes_back_exactly(spark, tmp_path):
    from pyspark.sql import types as T

    from churnforge.sources.csv import read_text_csv, write_csv

    values = [" outer spaces ", 'a "quoted" word', "two\nlines", "comma, inside", "plain"]
    schema = T.StructType([T.StructField("msno", T.StringType()), T.StructField("note", T.StringType())])
    write_csv(spark.createDataFrame([(v, "n") for v in values], schema), f"{tmp_path}/export")
    assert sorted(r["msno"] for r in read_text_csv(spark, f"{tmp_path}/export", schema).collect()) == sorted(values)


def test_written_tables_come_back_with_their_types(spark, tmp_path):
    schema = "msno string, day date, amount int, share double"
    rows = [("", dt.date(2017, 2, 28), 1, 0.1), (None, None, None, None), (' "x",\n', dt.date(1999, 12, 31), -5, 1e-300)]
    table = spark.createDataFrame(rows, schema)
    write_csv(table, f"{tmp_path}/typed")
    assert sorted(map(str, read_written_csv(spark, f"{tmp_path}/typed", table.schema).collect())) == sorted(map(str, table.collect()))
    (tmp_path / "dates.csv").write_text("day\n2017-02-30\n20170228\n2017-2-1\n2017-02-01\n")
    dates = read_written_csv(spark, f"{tmp_path}/dates.csv", table.select("day").schema)
    assert [r["day"] for r in dates.collect()] == [None, None, None, dt.date(2017, 2, 1)]
