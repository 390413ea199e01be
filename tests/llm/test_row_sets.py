"""Flags of chosen rows against plain membership."""

from churnforge.llm.row_sets import flag_rows


def test_flags_equal_membership(spark):
    numbers = [*range(40), 32767, 32768, 32769, 65536, (1 << 33) - 1, 1 << 33, (1 << 33) + 7]
    rows = spark.createDataFrame([(r, "x") for r in numbers], "row long, id string")
    chosen = spark.createDataFrame([(r,) for r in (0, 1, 8, 9, 39, 39, 32768, 65536, 1 << 33, 99)], "row long")
    found = {r["row"] for r in flag_rows(rows, chosen).where("chosen").collect()}
    assert found == {0, 1, 8, 9, 39, 32768, 65536, 1 << 33}
    assert flag_rows(rows, chosen).columns == ["row", "id", "chosen"]
    assert flag_rows(rows, chosen.limit(0)).where("chosen").count() == 0 and flag_rows(rows.limit(0), chosen).count() == 0
