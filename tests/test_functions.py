"""Scalar functions against JVM-semantics models: split, UTF-16 length, hash code, number text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamkit.functions import java_double_string, java_hash_code, java_split, utf16_length
from streamkit.operators.udfs import register_hash_code
from tests import models


def test_split_edge_cases(spark):
    rows = [("a,,b,,",), (",",), ("",), ("a",), (",a",), (",,,",), (None,)]
    got = spark.createDataFrame(rows, "s string").select(java_split("s", ",").alias("p")).collect()
    assert [r.p for r in got] == [["a", "", "b"], [], [""], ["a"], ["", "a"], [], None]


def test_length_and_hash_of_supplementary_character(spark):
    df = spark.createDataFrame([("a\U0001F600",), ("sensor_1",), ("",)], "s string")
    got = df.select(utf16_length("s").alias("n"), java_hash_code("s", 3).alias("h")).collect()
    assert [(r.n, r.h) for r in got] == [(3, 5598348), (8, -508622140), (0, 0)]


def test_registered_hash_code_matches_column_form(spark):
    name = register_hash_code(spark, "hash_code_test", factor=3)
    df = spark.createDataFrame([("sensor_1",), ("sensor_2",), ("sensor_3",), ("sensor_4",)], "s string")
    df.createOrReplaceTempView("ids_for_hash")
    got = spark.sql(f"SELECT s, {name}(s) AS h FROM ids_for_hash ORDER BY s").collect()
    assert [r.h for r in got] == [-508622140, -508622137, -508622134, -508622131]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_split_length_hash_match_models(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", java_split("s", ",").alias("p"), utf16_length("s").alias("n"),
                    java_hash_code("s", 3).alias("h")).collect()
    for r in got:
        assert r.p == models.java_split(r.s, ",")
        assert r.n == models.utf16_len(r.s)
        assert r.h == models.java_hash(r.s, 3)


FIXED = [30.0, 1e7, 0.001, 1e-4, -127.0, 85.0, 123456.789, 11.9, 9999999.9, 0.1 + 0.2,
         2.82879384806159e17, 1e23, -0.0, 0.0, 12345678.9, 2e-3, 1234567.0, 1.7976931348623157e308]


def test_double_text_fixed_values(spark):
    df = spark.createDataFrame([(x,) for x in FIXED] + [(None,)], "x double")
    got = [r.s for r in df.select(java_double_string("x").alias("s")).collect()]
    assert got[:-1] == [models.java_double(x) for x in FIXED]
    assert got[-1] is None
    assert got[:3] == ["30.0", "1.0E7", "0.001"]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e300, max_value=1e300)
                .filter(lambda v: v == 0 or abs(v) > 1e-300), min_size=1, max_size=30))
def test_double_text_round_trips_shortest(spark, xs):
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    for r in df.select("x", java_double_string("x").alias("s")).collect():
        assert float(r.s) == r.x
        assert r.s == models.java_double(r.x)


def test_pow_and_round_half_up(spark):
    df = spark.createDataFrame([(1.25,), (-1.25,), (None,)], "x double")
    got = df.select(F.pow("x", 2).alias("p"),
                    F.round(F.col("x").cast("decimal(38,10)"), 1).cast("double").alias("r")).collect()
    assert [(r.p, r.r) for r in got] == [(1.5625, 1.3), (1.5625, -1.3), (None, None)]


def test_sql_table_function_and_mean_aggregate(spark):
    from streamkit.operators.udfs import register_mean_udaf, register_split_udtf

    udtf = register_split_udtf(spark, "split_tokens_test")
    mean = register_mean_udaf(spark, "mean_of_test")
    spark.createDataFrame([("sensor_1", 1.0), ("sensor_1", 2.0), ("sensor_10", None)],
                          "id string, temp double").createOrReplaceTempView("udf_input")
    toks = spark.sql(f"SELECT id, token, len FROM udf_input, LATERAL {udtf}(id, '_') WHERE temp = 1.0").collect()
    assert [tuple(r) for r in toks] == [("sensor_1", "sensor", 6), ("sensor_1", "1", 1)]
    means = {r.id: r.m for r in spark.sql(f"SELECT id, {mean}(temp) AS m FROM udf_input GROUP BY id").collect()}
    assert means["sensor_1"] == 1.5


def test_split_keeps_a_last_token_that_is_a_line_end(spark):
    # Made-up strings whose last token is a carriage return.
    row = spark.createDataFrame([("you \r", "a,b,\r")], "x string, y string").select(
        java_split("x", " "), java_split("y", ",")).first()
    assert tuple(row) == (["you", "\r"], ["a", "b", "\r"])
