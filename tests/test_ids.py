"""Dense ids against a brute-force numbering."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tillroll.operators.ids import with_sequence_id


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_ids_follow_order(spark, partitions):
    keys = [7, 3, 100, -5, 42, 0, 8, 9, 1000000000000, 55] * 1 + list(range(200, 500, 7))
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k bigint, v string").repartition(5)
    out = with_sequence_id(df, ["k"], "id", offset=10, num_slices=partitions).collect()
    got = sorted((r["k"], r["id"]) for r in out)
    want = [(k, 11 + i) for i, k in enumerate(sorted(keys))]
    assert got == want


def test_ids_on_text_keys_and_empty_input(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "k string")
    assert [(r["k"], r["id"]) for r in with_sequence_id(df, ["k"], "id").orderBy("id").collect()] == [
        ("a", 1), ("b", 2), ("c", 3)]
    assert with_sequence_id(df.filter(F.lit(False)), ["k"], "id").count() == 0


def test_ids_over_several_keys_leave_nothing_persisted(spark):
    rows = [(n, t) for n in (None, 1, 2, 3) for t in (None, "a", "b", "é")]
    df = spark.createDataFrame([(n, t, datetime(2024, 1, 1 + (n or 0))) for n, t in rows], "n int, t string, at timestamp_ntz").repartition(3)
    got = with_sequence_id(df, ["at", "n", "t"], "id", num_slices=5).orderBy("id").collect()
    first = lambda x: (x is not None, x)
    assert [r.id for r in got] == list(range(1, 17))
    assert [(r.n, r.t) for r in got] == sorted(rows, key=lambda r: (r[0] or 0, first(r[0]), first(r[1])))
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0
