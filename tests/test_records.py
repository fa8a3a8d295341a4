"""Record conversion rules on small hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.functions.text import split_fields
from tidewater.operators.joins import join_lines, join_maps
from tidewater.operators.records import (Field, key_lines, key_maps, lines_to_maps, map_record, map_records, parse_json_lines,
                                         parse_lines, rows_to_lines, rows_to_maps)
from tidewater.plans.records import alarm_map, alarm_row, number_vector, reason_map, sql_view_chain, user_record_function


def test_split_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a,b,,",), ("a,,b",), (",,",), ("",)], "v string")
    got = [r.f for r in df.select(split_fields("v", ",").alias("f")).collect()]
    assert got == [["a", "b"], ["a", "", "b"], [], [""]]


FIELDS = (Field("field1"), Field("field2", "int"), Field("field3", "bigint"))


def test_parse_lines_ignores_extra_fields_and_rejects_bad(spark):
    df = spark.createDataFrame([("a,1,2,extra",), ("a,x,2",), ("a,1,",), (None,)], "value string")
    p = parse_lines(df, FIELDS)
    assert [tuple(r) for r in p.rows.collect()] == [("a", 1, 2)]
    assert sorted(r.problem for r in p.rejects.collect()) == ["bad field2", "null line", "too few fields"]


def test_parse_lines_strict_fails(spark):
    df = spark.createDataFrame([("a,x,2",)], "value string")
    with pytest.raises(Exception):
        parse_lines(df, FIELDS, strict=True).rows.collect()


def test_json_lines_quoted_numbers_and_corrupt_marker(spark):
    df = spark.createDataFrame([('{"a": "7", "b": "x", "extra": 1}',), ('{"a": 1',), ("",), (None,), ("[1]",)],
                               "value string")
    out = parse_json_lines(df, [("a", "a", "int"), ("b", "b", "string")]).collect()
    assert (out[0].a, out[0].b, out[0].corrupt) == (7, "x", None)
    assert (out[1].a, out[1].corrupt) == (None, '{"a": 1')
    assert out[2].corrupt == "" and out[3].corrupt is None and out[4].corrupt == "[1]"


def test_rows_to_lines_prints_null(spark):
    df = spark.createDataFrame([("a", None, 3)], "x string, y int, z int")
    assert rows_to_lines(df).first().line == "a,null,3"


def test_key_lines_and_missing_field(spark):
    df = spark.createDataFrame([("a,b,c",), ("a",)], "value string")
    p = key_lines(df, 1)
    assert [tuple(r) for r in p.rows.collect()] == [("b", "a,b,c")]
    assert p.rejects.count() == 1


def test_key_maps_turns_entry_into_text(spark):
    df = spark.createDataFrame([({"id": "1"},), ({"x": "2"},), ({"id": None},)], "m map<string,string>")
    p = key_maps(df, "id")
    assert [r.key for r in p.rows.collect()] == ["1"] and p.rejects.count() == 2


def test_join_lines_many_to_many(spark):
    left = spark.createDataFrame([("k", "k,1"), ("k", "k,2")], "key string, value string")
    right = spark.createDataFrame([("k", "k,a"), ("k", "k,b"), ("k", "k,c"), ("z", "z,1")], "key string, value string")
    out = sorted(r.line for r in join_lines(left, right).collect())
    assert len(out) == 6 and out[0] == "k,1k,a"


def test_join_maps_right_wins_even_null(spark):
    left = spark.createDataFrame([("1", {"id": "1", "a": "x", "b": "y"})], "key string, m map<string,string>")
    right = spark.createDataFrame([("1", {"id": "1", "a": None})], "key string, m map<string,string>")
    assert join_maps(left, right).first().m == {"id": "1", "a": None, "b": "y"}


def test_lines_to_maps_and_rows_to_maps(spark):
    df = spark.createDataFrame([("k1,5,extra",), ("k2",)], "value string")
    p = lines_to_maps(df)
    assert [r.m for r in p.rows.collect()] == [{"key0": "k1", "key1": "5"}]
    rows = spark.createDataFrame([(1, None)], "a int, b string")
    assert rows_to_maps(rows, {"x": "a", "y": "b"}).first().m == {"x": "1", "y": None}


def test_record_code_leaves_pickling_alone(spark, small_dir):
    """Jobs with Python code must not change how later jobs of the session are sent to the workers."""
    from pyspark import cloudpickle

    from tidewater.plans.features import feature_convex_hulls
    from tidewater.plans.records import user_record_function
    assert user_record_function(spark, small_dir).count() > 0
    assert feature_convex_hulls(spark, small_dir).count() > 0
    assert not cloudpickle.list_registry_pickle_by_value()


def test_user_code_of_all_four_kinds(spark):
    # Made-up alarm lines.
    df = spark.createDataFrame([("s1, Fan_Fail ,roof,2,-1.5",), ("s2",), (None,)], "value string")
    row, entries = map_record(alarm_row, "bid string, reason string, fields int"), map_record(alarm_map, "map<string, string>")
    words, vector = map_record(reason_map, "map<string, string>"), map_record(number_vector, "array<double>")
    got = df.select(row("value").alias("r"), entries("value").alias("m")).select("r.*", "m", words("r"), vector("m")).collect()
    assert [tuple(r) for r in got] == [
        ("s1", "fan_fail", 5, {"field2": "roof", "field3": "2", "field4": "-1.5"}, {"fan": "s1", "fail": "s1"}, [2.0, -1.5]),
        ("s2", None, 1, {}, {}, []), (None, None, 1, {}, {}, [])]


def test_user_code_on_batches(spark):
    doubled = map_records(spark.range(5), lambda batch: batch * 2, "id long")
    assert sorted(r.id for r in doubled.collect()) == [0, 2, 4, 6, 8]


def test_user_sql_over_messages(spark, small_dir):
    steps = {"own_topics": "SELECT topic, count(*) AS n FROM messages GROUP BY topic", "own_total": "SELECT sum(n) AS n FROM own_topics"}
    assert sql_view_chain(spark, small_dir, steps).first().n == spark.table("messages").count()
    assert sql_view_chain(spark, small_dir).columns == ["hour", "reason", "lines", "messages"]
    assert {len(r.numbers) for r in user_record_function(spark, small_dir).collect()} >= {2}


def test_each_line_is_split_and_parsed_once(spark):
    lines = spark.createDataFrame([("a,1,2026-01-01 00:00:00",), ("b,x,2026-01-01 00:00:00",)], "value string")
    fields = (Field("name"), Field("n", "int"), Field("at", "timestamp", fmt="yyyy-MM-dd HH:mm:ss"))

    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    once = plan(lines.select(split_fields("value", ",").alias("parts"))).count("split(")
    for part in parse_lines(lines, fields):
        assert plan(part).count("split(") == once
        assert plan(part).count("yyyy-MM-dd") == 1
