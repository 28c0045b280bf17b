"""JSON feed values: only a single object decodes, and it is parsed once."""

from __future__ import annotations

from pyspark.sql import functions as F

from lanewise.functions.json import decode_frame


def test_text_after_the_object_is_rejected(spark):
    # Made-up values, most of them damaged on purpose.
    values = ['{"a": 1}', ' {"a": 2} ', '{"a": 3} junk', '{"a": 4}{"a": 5}', '{"a": 6}, {"a": 7}', '{"a": 8}, null', "[1]", "", None,
              '{"a": 9}] junk', '{"a": 10}] [{"a": 11}', '{"a": 12}, "x"] junk', '{"a": 13, "a": 14}']
    rows = spark.createDataFrame(list(enumerate(values)), "n int, value string")
    found = decode_frame(rows, ["n"], F.col("value"), [("a", "double")]).orderBy("n").collect()
    assert [r.a for r in found] == [1.0, 2.0] + [None] * 11


def test_filters_do_not_repeat_the_parse(spark):
    rows = spark.createDataFrame([(1, '{"a": 1, "b": 2}')], "n int, value string").repartition(2)
    found = decode_frame(rows, ["n"], F.col("value"), [("a", "double"), ("b", "double")]).where("a > 0 and b > 0 and a < b")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parse_json") + plan.count("parseJson") <= 2
    assert found.count() == 1
