"""Compare a DataFrame with a DuckDB statement over the corpus tables."""

import os

import duckdb


def assert_same_rows(df, source_dir: str, sql: str) -> None:
    """The statement returns the rows and columns of ``df``, in any order."""
    con = duckdb.connect()
    for name in ("documents", "embeddings", "benchmark"):
        con.execute(f"create view {name} as select * from read_parquet('{os.path.join(source_dir, name)}.parquet')")
    wanted = con.execute(sql)
    assert [column[0] for column in wanted.description] == df.columns
    assert sorted(wanted.fetchall()) == sorted(map(tuple, df.collect()))
