import pytest
from pyspark.sql import functions as F

from marquee.functions import missing_to_null, parse_decimal, parse_minutes, slug, split_entries, utrim
from marquee.functions.text import sanitize_utf8


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,minutes", [
    ("1h 34m", 94), ("2h", 120), ("45m", 45), ("90min", 90), ("90 min", None), ("1H", None),
    ("1.5h", 300), ("0m", None), ("3h 5m 10s", 185), (None, None),
])
def test_runtime_rules(spark, text, minutes):
    assert one(spark, parse_minutes, text) == minutes


@pytest.mark.parametrize("text,value", [
    ("12.0", 12), ("1e3", 1000), (" 7 ", 7), ("-2.5", -2.5), ("+.5", 0.5),
    ("1,000", None), ("1.2K", None), ("$5", None), ("7,3", None), ("inf", None), ("1_000", None), ("TBA", None),
])
def test_number_rules(spark, text, value):
    got = one(spark, parse_decimal, text)
    assert (got is None and value is None) or float(got) == value


def test_missing_tokens(spark):
    df = spark.createDataFrame([(t,) for t in ["NA", "N/A", "", "<NA>", "nan", "#N/A", " NA", "x"]], "v string")
    out = [r[0] for r in df.select(missing_to_null("v")).collect()]
    assert out == [None, None, None, None, None, None, " NA", "x"]


def test_unicode_trim(spark):
    assert one(spark, utrim, "  Calla R. Abara 　") == "Calla R. Abara"


def test_split_counts_blanks(spark):
    df = spark.createDataFrame([("A, , B,",)], "v string")
    items = df.select(split_entries("v").alias("e")).first()["e"]
    assert [(e["position"], e["value"]) for e in items] == [(1, "A"), (3, "B")]
    kept = df.select(split_entries("v", keep_blank=True).alias("e")).first()["e"]
    assert [e["value"] for e in kept] == ["A", "", "B", ""]


@pytest.mark.parametrize("name,expected", [("Zoë Lane", "zo__lane"), ("A.B", "a_b"), ("A B", "a_b"),
                                            ("  Mixed_Case9 ", "mixed_case9")])
def test_slug(spark, name, expected):
    assert one(spark, slug, name) == expected


def test_sanitize_keeps_valid_text_and_nulls(spark):
    df = spark.createDataFrame([("Renée � ok",), (None,)], "v string")
    assert [r[0] for r in df.select(sanitize_utf8("v")).collect()] == ["Renée � ok", None]


def test_sanitize_drops_invalid_bytes(spark):
    df = spark.sql("SELECT cast(X'41C328' AS STRING) AS v")
    assert df.select(sanitize_utf8("v")).first()[0] == "A("
