"""Rules for odd lines, the profile join's hot key, CSV appends and half-written snapshots. All records are made up."""

import json

import pytest
from pyspark.sql import functions as F

from dossier.functions.json import is_json_object, text_map
from dossier.operators.reports import ja_reports
from dossier.operators.tables import ja_window_stats, tz_credit_slices, tz_sections
from dossier.plans import snapshot
from dossier.sources.csv import read_stripped_profile
from dossier.sources.lines import read_feed


@pytest.mark.parametrize("text, good", [
    ('{"a": 1}', True), (' {"a": 1}\r', True), ('{"a": 1}{"a": 2}', False), ('{"a": 1}, {"a": 2}', False),
    ('{"a": 1} junk}', False), ('{"a": NaN}', False), ('[{"a": 1}]', False), ("5", False), ('{"a": 1', False)])
def test_a_line_is_exactly_one_object(spark, text, good):
    assert spark.createDataFrame([(text,)], "t STRING").select(is_json_object("t")).first()[0] is good


def test_repeated_key_keeps_its_last_value(spark):
    row = spark.createDataFrame([('{"a": 1, "b": 2, "a": 3}',)], "t STRING").select(F.map_entries(text_map("t"))).first()[0]
    assert [tuple(e) for e in row] == [("a", "3"), ("b", "2")]


def test_appended_profile_is_stripped(spark, tmp_path):
    (tmp_path / "old.csv").write_text('" Ann ",1,"",,a,b,c,d,e," "\n')
    assert list(read_stripped_profile(spark, str(tmp_path)).first()) == ["Ann", "1", None, None, "a", "b", "c", "d", "e", None]


def test_snapshot_goes_on_after_a_half_written_version(spark, sf001, tmp_path):
    lines = {f: read_feed(spark, sf001, f"{f}_feed") for f in ("ja", "tz", "br")}
    (tmp_path / "state" / "v=1").mkdir(parents=True)
    (tmp_path / "state" / "v=1" / "part-0.parquet").write_text("half")
    assert snapshot.upsert_snapshot(spark, str(tmp_path), lines).count() > 0
    assert snapshot._versions(spark, f"{tmp_path}/state") == [2]


def feed(spark, docs):
    rows = [(str(i), json.dumps(doc)) for i, doc in enumerate(docs)]
    return spark.createDataFrame(rows, "file_name STRING, line STRING").withColumn("landed_at", F.current_timestamp())


def reasons(reports):
    return {int(r["file_name"]): r["reason"] for r in reports.collect()}


def test_statistics_count_only_as_text(spark):
    stats = {"TJXX_90d": {"regfirsttime": "d"}}
    element = lambda desc: {"RS": {"desc": desc}}
    lines = feed(spark, [{"idCard": str(i), "data": {"RSL": rsl}} for i, rsl in enumerate([
        [element(json.dumps(stats))], [element(stats)], [element(json.dumps(stats)), element(stats)], [element(stats), element(json.dumps(stats))]])])
    assert reasons(ja_reports(lines)) == {0: None, 1: "ja_bad_desc", 2: None, 3: "ja_bad_desc"}
    positions = ja_window_stats(lines).select("idCard", "rsl_pos").distinct().collect()
    assert {tuple(r) for r in positions} == {("0", 0), ("2", 0), ("3", 1)}


def payload(loan_offer_sum=5, **changes):
    credit = {"eveSums": [{"slice_name": "m1", "loan_offer_sum": loan_offer_sum}], "sections": [{"section_name": "s", "verif_count": 2}]}
    return {"basic_info": {"idcard": "1"}, "score_l": 600, "mb_infos": [{"credit_info": credit}]} | changes
