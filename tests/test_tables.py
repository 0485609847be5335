"""Tables with composite keys and typed values. All rows are made up for the tests."""

import datetime as dt

from recondeck.operators.tables import Reference, Table, broken_references, reconcile_tables

D = dt.date(2024, 5, 29)


def test_nulls_and_nan_in_keys_and_values(spark):
    """A key with a null equals none; null is no difference; NaN equals NaN."""
    nan = float("nan")
    schema = "a long, b string, x double, y date"
    rows = [(1, "p", nan, D), (1, None, 1.0, D), (2, "p", 1.0, None), (3, "p", 2.0, D), (3, "p", 3.0, D), (4, "p", 1.0, D)]
    copy = [(1, "p", nan, D), (1, None, 1.0, D), (2, "p", None, D), (3, "p", 2.0, D), (3, "p", 2.0, D)]
    tables = {"t": (spark.createDataFrame(rows, schema), spark.createDataFrame(copy, schema))}
    found = reconcile_tables([Table("t", ["a", "b"]), Table("t", ["a"], ["y"])], lambda n: tables[n][0], lambda n: tables[n][1], D)
    # By (a, b): two rows are missing, and the row with 3.0 differs from both copies. By a alone only one row is missing.
    assert [(r.failure_message.split(" - ")[1], r.failure_details) for r in found.collect()] == [
        ("Source vs Target [t]", "2 Row(s) missing in t_copy table"),
        ("Data Validation between source and target [t]", "4 Row(s) with mismatched details between t and t_copy tables")]


def test_references_count_rows_whose_parent_was_lost(spark):
    parents, children = spark.createDataFrame([(i,) for i in (1, 2, 3)], "id long"), spark.createDataFrame(
        [(1,), (1,), (1,), (2,), (9,), (None,)], "parent long")
    source = {"p": parents, "c": children}
    copy = {"p": parents.where("id > 1"), "c": children}
    found = broken_references([Reference("c", "parent", "p", "id")], source.get, copy.get, D).collect()
    assert [r.failure_details for r in found] == ["3 Row(s) in c_copy table refer to a row missing in p_copy table"]
