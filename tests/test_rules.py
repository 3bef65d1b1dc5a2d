"""Typing rules on JSON text: the text rule, integers, booleans, dates, placeholders."""

import json

import pytest
from pyspark.sql import functions as F

from visitlake.functions.casts import (
    RULE_SQL,
    null_placeholder,
    to_bool_rule,
    to_compact_date,
    to_int_rule,
    to_iso_date,
)
from visitlake.functions.json import json_text, parse_json

DOC = json.dumps(
    {
        "s": "abc",
        "n": 1.5,
        "i": 7,
        "b": True,
        "z": None,
        "o": {"x": 1},
        "a": [1, 2],
        "looks": "[x]",
        "big": 9223372036854775808,
        "neg": -5,
        "q": "7",
    }
)


def texts(spark, doc, paths):
    df = spark.createDataFrame([(doc,)], "j string").select(parse_json(F.col("j")).alias("v"))
    return df.select(*[json_text("v", p).alias(str(i)) for i, p in enumerate(paths)]).first()


def test_text_rule(spark):
    got = texts(spark, DOC, ["$.s", "$.n", "$.i", "$.b", "$.z", "$.o", "$.a", "$.looks", "$.big", "$.missing", "$.o.x"])
    assert list(got) == ["abc", "1.5", "7", "true", None, None, None, "[x]", "9223372036854775808", None, "1"]


def test_malformed_json_gives_null_everywhere(spark):
    # A truncated record, made up for the test.
    got = texts(spark, '{"s": "abc", "i": 7', ["$.s", "$.i"])
    assert list(got) == [None, None]


CASES = {
    "int": [("7", 7), ("-5", -5), ("0012", 12), ("n/a", None), ("1.5", None), ("true", None),
            ("9223372036854775808", None), (" 5", None), ("5\n", None), ("", None), (None, None)],
    "bool": [("true", True), ("TRUE", True), ("False", False), ("1", None), ("yes", None), (None, None)],
    "compact_date": [("20240101", "2024-01-01"), ("20240230", None), ("2024-01-01", None), ("2024011", None), (None, None)],
    "iso_date": [("2024-3-5", "2024-03-05"), ("2024-03-05", "2024-03-05"), (" 2024-03-05", None), ("05/03/2024", None),
                 ("2024-02-30", None), ("2024-003-05", None), (None, None)],
    "geo": [("not available in demo dataset", None), ("Not available in demo dataset", "Not available in demo dataset"),
            ("not available in demo dataset ", "not available in demo dataset "), ("(not set)", "(not set)")],
}
COLUMN_RULES = {"int": to_int_rule, "bool": to_bool_rule, "compact_date": to_compact_date, "iso_date": to_iso_date, "geo": null_placeholder}


@pytest.mark.parametrize("rule", sorted(CASES))
def test_rule_column_and_sql_forms_agree(spark, rule):
    values = CASES[rule]
    df = spark.createDataFrame([(v,) for v, _ in values], "t string")
    out = df.select(
        COLUMN_RULES[rule](F.col("t")).cast("string").alias("c"), F.expr(RULE_SQL[rule]("t")).cast("string").alias("s")
    ).collect()
    for (value, expected), row in zip(values, out):
        exp = None if expected is None else str(expected).lower() if isinstance(expected, bool) else str(expected)
        assert row["c"] == exp, (rule, value, row)
        assert row["s"] == exp, (rule, value, row)
