import datetime as dt
import math

from pyspark.sql import functions as F

from podium.functions.codec import decode_json, is_json_object
from podium.functions.dates import edition_season, edition_year, parse_compact_date
from podium.functions.numbers import decimal_number, finite_decimal, weight_kg
from podium.functions.text import clean_string, is_blank
from podium.plans.messages import field_types, schema_drift
from podium.schemas import RESULTS_SCHEMA


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_string_strips_spaces_only(spark, ansi):
    got = one_col(spark, ["  GOLD ", "\tGold\t", "Ünïcode ÉTÉ", "a  b", None, ""], clean_string)
    assert got == ["gold", "\tgold\t", "ünïcode été", "a  b", None, ""]


def test_clean_string_is_idempotent_and_case_blind(spark):
    vals = ["  Mixed Case ", "ÀÉÎ", "x\n", " y"]
    once = one_col(spark, vals, clean_string)
    twice = one_col(spark, once, clean_string)
    upper = one_col(spark, [v.upper() for v in vals], clean_string)
    assert once == twice == upper


def test_is_blank(spark):
    assert one_col(spark, ["", "  ", "\t\n", " ", "x", None], is_blank) == [True, True, True, True, False, False]


def test_weight_kg_forms(spark, ansi):
    cases = {
        "130-141": 135.5, "63-70": 66.5, "70": 70.0, "70.": 70.0, "70.5": 70.5, "0": 0.0,
        ".5": None, "-70": None, "1e2": None, "70,5": None, "63.5-70": None, "130 - 141": None,
        "60-": None, "1-2-3": None, "nan": None, "": None, " 70": None, "n/a": None, "70\n": None,
    }
    got = one_col(spark, list(cases), weight_kg)
    assert dict(zip(cases, got)) == cases
    assert one_col(spark, [None], weight_kg) == [None]


def test_decimal_number(spark, ansi):
    cases = {" 175 ": 175.0, "175.5": 175.5, "0.5": 0.5, "0": 0.0, "175 cm": None, "": None,
             "63-70": None, "70,5": None, "n/a": None, "\t80\n": 80.0, "inf": None, "70d": None}
    got = one_col(spark, list(cases), decimal_number)
    assert dict(zip(cases, got)) == cases
    nan = one_col(spark, ["nan", "NaN"], decimal_number)
    assert all(math.isnan(x) for x in nan)
    assert one_col(spark, ["nan"], finite_decimal) == [None]


def test_parse_compact_date(spark, ansi):
    cases = {
        "4April1949": dt.date(1949, 4, 4), "04April1949": dt.date(1949, 4, 4), "4april1949": dt.date(1949, 4, 4),
        "4Apr1949": dt.date(1949, 4, 4), "14Apr1949": dt.date(1949, 4, 14), "4May1949": dt.date(1949, 5, 4),
        "31Sep1950": None, "30February1950": None, "1949": None, "1950-03-02": None, "c. 1950": None,
        "4 April 1949": None, "": None, "4Sept1949": None, "123April1949": None, "4April19490": None,
    }
    got = one_col(spark, list(cases), parse_compact_date)
    assert dict(zip(cases, got)) == cases


def test_edition_year_and_season(spark):
    vals = ["1948 Winter Games", "2012 summer games", "Games 1900", None, "19x8 Summer"]
    assert one_col(spark, vals, edition_year) == [1948, 2012, None, None, None]
    assert one_col(spark, vals, edition_season) == ["winter", "summer", None, None, "summer"]


def test_json_object_detection(spark):
    vals = ['{"a": 1}', "{}", "[{}]", '{"a": 1, "b', "k=v", '"s"', "12", None]
    assert one_col(spark, vals, is_json_object) == [True, True, False, False, False, False, False, False]


def test_decode_json_field_rules(spark, ansi):
    # made-up messages for the test
    vals = [
        '{"edition": "1948 Winter Games", "edition_id": 7, "result_id": 12345678901234, "athlete_id": 5}',
        '{"edition_id": "7", "athlete_id": "5"}',
        '{"edition": "caf\\u00e9", "medal": null, "source_system": "x"}',
        '[{"edition": "a"}]',
        '{"edition": "cut',
        '{"edition_id": 3000000000, "athlete_id": 2.5}',
    ]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(decode_json(F.col("v"), RESULTS_SCHEMA)).collect()]
    assert (got[0]["edition"], got[0]["edition_id"], got[0]["result_id"], got[0]["athlete_id"]) == ("1948 Winter Games", 7, 12345678901234, 5)
    assert got[1]["edition_id"] is None and got[1]["athlete_id"] is None
    assert got[2]["edition"] == "café" and got[2]["medal"] is None
    for r in got[3:5]:
        assert all(v is None for v in r.asDict().values())
    assert got[5]["edition_id"] is None and got[5]["athlete_id"] is None


def test_only_one_whole_json_object_counts(spark, ansi):
    # made-up messages for the test
    vals = ["{'a': 1}", '{"a": 1} tail', '{"a": 1} {"b": 2}', '{"a": 1},{"b": 2}', ' {"a": 1} ']
    assert one_col(spark, vals, is_json_object) == [False, False, False, False, True]
    broken = spark.createDataFrame([(bytearray(b'{"a": "\xff"}'),)], "v binary")
    assert not broken.select(is_json_object(F.col("v").cast("string"))).first()[0]


def test_text_fields_take_the_json_text_of_other_values(spark, ansi):
    # made-up messages for the test
    vals = ['{"sport": "judo"}', '{"sport": 5}', '{"sport": {"a": 1}}', '{"sport": true}', "{'sport': 'judo'}", '{"sport": 1, "sport": null}']
    got = one_col(spark, vals, lambda c: decode_json(F.col(c) if isinstance(c, str) else c, RESULTS_SCHEMA)["sport"])
    assert got == ["judo", "5", '{"a":1}', "true", None, None]


def test_decoding_parses_a_text_once(spark):
    # Spark shares the parsed value among its uses only where none of them depends on a condition.
    decoded = spark.createDataFrame([("{}",)], "v string").select(decode_json(F.col("v"), RESULTS_SCHEMA))
    assert "THEN from_json(" not in decoded._jdf.queryExecution().optimizedPlan().toString()


def test_infinite_measures_are_no_numbers(spark, ansi):
    assert one_col(spark, ["1e999", "-1e999", "1e3"], decimal_number) == [None, None, 1000.0]
    assert one_col(spark, ["9" * 400, "63-70", "70."], weight_kg) == [None, 66.5, 70.0]


def test_field_types_of_odd_objects(spark):
    # made-up messages for the test
    vals = [
        '{"athlete_id": 7, "x": 7.0, "y": 1e2, "z": 99999999999999999999, "t": "5", "b": false, "n": null, "o": {"a": 1}, "l": []}',
        '{"x": 1, "x": "last"}',
        '{"o": {"a": 1, "a": 2}, "x": 3}',
        "{}",
    ]
    got = [{e.field: e.json_type for e in found} for found in one_col(spark, vals, lambda c: field_types(F.col(c) if isinstance(c, str) else c))]
    first = ["integer", "fraction", "fraction", "integer", "string", "boolean", "null", "object", "array"]
    assert got == [dict(zip(["athlete_id", "x", "y", "z", "t", "b", "n", "o", "l"], first)), {"x": "string"}, {"o": "object", "x": "integer"}, {}]


def test_values_lost_in_decoding_are_counted(spark):
    # made-up messages for the test
    vals = ['{"athlete_id": "7", "extra": 1}', '{"athlete_id": 7, "edition_id": 3000000000}', "[1]", None]
    msgs = spark.createDataFrame([(v and bytearray(v.encode()),) for v in vals], "value binary")
    got = {(r.field, r.json_type): (r.n_messages, r.n_lost) for r in schema_drift(msgs).collect()}
    assert got["athlete_id", "string"] == (1, 1) and got["athlete_id", "integer"] == (1, 0)
    assert got["extra", "integer"] == (1, 1) and got["edition_id", "integer"] == (1, 1) and got["edition_id", "absent"] == (1, 0)
    assert all(sum(n for (f, _), (n, _) in got.items() if f == c) == 2 for c in RESULTS_SCHEMA.fieldNames())


def test_drift_report_parses_a_message_once_for_all_its_fields(spark, capsys):
    msgs = spark.createDataFrame([(bytearray(b'{"athlete_id": 7}'),)], "value binary")
    capsys.readouterr()
    schema_drift(msgs).explain()
    assert capsys.readouterr().out.count("from_json(MapType(StringType,VariantType") == 1


def test_drift_report_lists_null_fields_once_for_each_message(spark):
    msgs = spark.createDataFrame([(bytearray(b'{"athlete_id": 7}'),)], "value binary")
    plan = schema_drift(msgs)._jdf.queryExecution().optimizedPlan().toString()
    assert "isnull(row#" not in plan[: plan.index("Generate inline")] and plan.count("isnull(row#") == len(RESULTS_SCHEMA)


def test_drift_report_of_odd_messages(spark):
    # made-up messages for the test: redelivered, with a repeated name, with a null, empty, and no object
    vals = ['{"sport": "judo"}', '{"sport": "judo"}', '{"sport": 1, "sport": null}', '{"sport": null, "sport": [1], "x": null}', "{}", "5", None]
    msgs = spark.createDataFrame([(v and bytearray(v.encode()),) for v in vals], "value binary")
    got = {(r.field, r.json_type): (r.declared, r.n_messages, r.n_lost) for r in schema_drift(msgs).filter("json_type <> 'absent' OR field = 'sport'").collect()}
    sport = {("sport", "string"): (True, 2, 0), ("sport", "null"): (True, 1, 0), ("sport", "array"): (True, 1, 0), ("sport", "absent"): (True, 1, 0)}
    assert got == sport | {("x", "null"): (False, 1, 0)}
