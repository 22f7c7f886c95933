"""The exact numbering helpers agree with a plain row_number() window, whatever the skew, block
size or partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from folio.operators.numbering import number_by_int_within_groups, number_rows, number_within_groups

groups = st.sampled_from(["hot", "a", "b", "c"])
rows_strategy = st.lists(st.tuples(groups, st.integers(-3000, 3000)), min_size=1, max_size=300, unique=True)


def _expected(df):
    w = Window.partitionBy("g").orderBy("v")
    return {(r.g, r.v): r.e for r in df.withColumn("e", F.row_number().over(w)).collect()}


@settings(max_examples=8, deadline=None)
@given(data=rows_strategy, block=st.sampled_from([1, 3, 64, 1024]), parts=st.integers(1, 6))
def test_block_numbering_matches_window(spark, data, block, parts):
    df = spark.createDataFrame(data, "g string, v int").repartition(parts)
    got = {(r.g, r.v): r.pos for r in number_by_int_within_groups(df, ["g"], "v", "pos", block).collect()}
    assert got == _expected(df)


@settings(max_examples=5, deadline=None)
@given(data=rows_strategy, parts=st.integers(1, 6))
def test_segment_numbering_matches_window(spark, data, parts):
    df = spark.createDataFrame(data, "g string, v int").repartition(parts)
    got = {(r.g, r.v): r.pos for r in number_within_groups(df, ["g"], ["v"], "pos").collect()}
    assert got == _expected(df)


def test_global_numbering_with_a_hot_key(spark):
    data = [("hot", i) for i in range(500)] + [(f"k{i}", i) for i in range(50)]
    df = spark.createDataFrame(data, "g string, v int").repartition(5)
    got = number_rows(df, ["g", "v"], "n", total_name="t").collect()
    ordered = sorted(data)
    assert sorted((r.n, r.g, r.v) for r in got) == [(i + 1, g, v) for i, (g, v) in enumerate(ordered)]
    assert {r.t for r in got} == {len(data)}
