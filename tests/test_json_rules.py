"""What counts as one JSON object, at any depth, and how numbers become text. All records are made up for the test."""

import json

import pytest

from dossier.functions.json import is_json_object, level, text_map
from dossier.operators import tables
from dossier.operators.features import br_features
from dossier.operators.reports import br_reports

NOT_ONE = ['{"a":1}]', '{"a":1}] junk', '{"a":1}} junk', '{"a":1}}', '{"a":[{"b":1}]}]', '{"a":1} junk', '{"a":1}{"a":2}', '{"a":1},{"a":2}',
           '{"a":1}]}', '{"a":1}]}]', "{'a':1}", '{"a":1', '[{"a":1}]', "1", '"a"', "", "{1.5:2}", '{"a":01.5}', '{"a":1.2.3}']
ONE = {'{"a":[{"b":[1]}]}': '[{"b":[1]}]', ' {"a":"}] 1.5, x"} ': "}] 1.5, x", '{"a":null}': None, "{}": None, '{"a":true}': "true"}
NUMBERS = {"12345678.9": "12345678.9", "0.0005": "0.0005", "1e3": "1000", "-2.5E-3": "-0.0025", "12E+0": "12", "0": "0", "-7": "-7", "1.50": "1.50",
           "123456789012345678901234567890": "123456789012345678901234567890", "0.1234567890123456789": "0.1234567890123456789", "1e30": "1" + "0" * 30,
           '"1e3"': "1e3", '"1.50"': "1.50"}


def read(spark, texts):
    """Each text with whether it is one object, and its field ``a`` by both readers."""
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING").select(
        "t", is_json_object("t").alias("one"), level("t", ["a"])["a"].alias("field"), text_map("t").alias("map"))
    return {r["t"]: r for r in rows.collect()}


def test_other_text_is_not_an_object(spark):
    found = read(spark, NOT_ONE)
    assert {t: (r["one"], r["field"], r["map"]) for t, r in found.items()} == dict.fromkeys(NOT_ONE, (False, None, None))


def test_objects_are_read_whole(spark):
    found = read(spark, ONE)
    assert {t: (r["one"], r["field"], r["map"].get("a")) for t, r in found.items()} == {t: (True, v, v) for t, v in ONE.items()}


def test_numbers_become_plain_decimals(spark):
    texts = {f'{{"b": "x: 2.50, y", "a" : {n}}}': v for n, v in NUMBERS.items()}
    found = read(spark, texts)
    assert {t: (r["field"], r["map"]["a"], r["map"]["b"]) for t, r in found.items()} == {t: (v, v, "x: 2.50, y") for t, v in texts.items()}


def line(text):
    return [("f", None, text)], "file_name STRING, landed_at TIMESTAMP, line STRING"


@pytest.mark.parametrize("as_text", [False, True])
def test_fractions_below_every_level(spark, as_text):
    """A fraction keeps its digits whether levels are objects or text of them."""
    wrap = (lambda v: json.dumps(v)) if as_text else (lambda v: v)
    als = wrap({"m3": wrap({"id": wrap({"nbank": wrap({"tot_mons": 12345678.9})})})})
    lines = spark.createDataFrame(*line(json.dumps({"idCard": "1", "swift_number": 0.0005, "ApplyLoanStr": als, "RiskStrategy": wrap({"Rule": wrap({"weight": 0.0005})})})))
    assert br_features(br_reports(lines)).first()["tot_mons_str"] == "12345678.9"
    assert list(tables.br_apply_metrics(lines).first()) == ["1", "0.0005", "m3", "id", "nbank", "tot_mons", "12345678.9"]
    assert tables.br_decisions(lines).first()["rs_rule_weight"] == "0.0005"


def test_text_after_a_nested_object_spoils_it(spark):
    for junk in (" junk", "{}", "] junk", "} junk"):
        text = json.dumps({"m3": {"id": {"nbank": {"tot_mons": 1}}}}) + junk
        rule = json.dumps({"hit_rules": {"ruleapplyloan": {"R1": {"weight": 1}}}}) + junk
        lines = spark.createDataFrame(*line(json.dumps({"idCard": "1", "ApplyLoanStr": text, "Rule": rule, "RiskStrategy": '{"scene": "x"}' + junk})))
        assert br_reports(lines).first()["reason"] == "br_bad_level"
        assert tables.br_apply_metrics(lines).count() == tables.br_rule_hits(lines).count() == 0
        assert tables.br_decisions(lines).first()["scene"] is None
