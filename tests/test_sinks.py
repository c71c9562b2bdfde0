"""CSV dialects, export, snapshot merge and stream restart on small made-up rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from dossier.plans.snapshot import current_snapshot, upsert_snapshot
from dossier.schemas import PROFILE_DDL
from dossier.sources.csv import count_files, export_csv, parse_profile_lines, read_lossless, write_lossless
from dossier.sources.lines import LINE_DDL

from .bags import assert_same_bag
from .test_golden import BR, JA, TZ

# Made-up profile lines in the dialect earlier runs wrote.
CSV_LINES = [
    'Ann,001,,2,0,,"","",5,""',
    '"Bo, Jr.",002,"a \\"q\\" b",  sp ,x',
    "a,b,c,d,e,f,g,h,i,j,extra",
    "   ",
]


def test_parse_profile_lines(spark):
    df = spark.createDataFrame([(line,) for line in CSV_LINES], "line STRING")
    rows = parse_profile_lines(df).collect()
    assert_same_bag(rows, [
        ("Ann", "001", None, "2", "0", None, "", "", "5", ""),
        ("Bo, Jr.", "002", 'a "q" b', "  sp ", "x", None, None, None, None, None),
        ("a", "b", "c", "d", "e", "f", "g", "h", "i", "j"),
    ])


def test_lossless_round_trip(spark, tmp_path):
    rows = [("张 三 ", "00\"1", None, "", "a,b", "line\nbreak", " lead", "trail ", "\\N?", "x")]
    df = spark.createDataFrame(rows, PROFILE_DDL)
    write_lossless(df, str(tmp_path / "l"))
    assert_same_bag(read_lossless(spark, str(tmp_path / "l")).collect(), rows)


def test_export_appends_n_files(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    (src / "part-1.csv").write_text("\n".join(CSV_LINES[:3]) + "\n", encoding="utf-8")
    before = sorted(os.listdir(src))
    dst = str(tmp_path / "dst")
    first = export_csv(spark, str(src), dst, files=2).collect()
    second = export_csv(spark, str(src), dst, files=2).collect()
    assert len(first) == 3 and sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert count_files(spark, dst) == 4
    assert sorted(os.listdir(src)) == before
    assert spark.read.csv(dst).count() == 6
    # The default dialect merges '' into null and strips edge spaces.
    bo = [r for r in first if r.idCard == "002"][0]
    assert bo.loan_offer_sum == "sp"


def _lines(spark, texts, day):
    return spark.createDataFrame([(f"d{day}.json", dt.datetime(2018, 1, day), t) for t in texts], LINE_DDL)


def test_snapshot_order_free_and_idempotent(spark, tmp_path):
    whole = {"ja": _lines(spark, JA, 1), "tz": _lines(spark, TZ, 2), "br": _lines(spark, BR, 3)}
    once = upsert_snapshot(spark, str(tmp_path / "a"), whole).collect()
    # Later reports for 003 replace earlier ones; arrival order must not matter.
    late_br = {"ja": _lines(spark, [], 1), "tz": _lines(spark, [], 1), "br": _lines(spark, [BR[2]], 9)}
    a = upsert_snapshot(spark, str(tmp_path / "b"), whole)
    a = upsert_snapshot(spark, str(tmp_path / "b"), late_br).collect()
    b = upsert_snapshot(spark, str(tmp_path / "c"), late_br)
    b = upsert_snapshot(spark, str(tmp_path / "c"), whole).collect()
    assert_same_bag(a, b)
    assert len({r.idCard for r in once}) == len(once) == 3
    again = upsert_snapshot(spark, str(tmp_path / "c"), whole).collect()
    assert_same_bag(again, b)
    row_003 = [r for r in b if r.idCard == "003"][0]
    assert row_003.tot_mons_str == "1"


def test_snapshot_rewrites_only_buckets_with_newer_reports(spark, tmp_path):
    def files():
        return {str(f.relative_to(tmp_path)) for f in tmp_path.rglob("*.parquet")}

    whole = {"ja": _lines(spark, JA, 1), "tz": _lines(spark, TZ, 2), "br": _lines(spark, BR, 3)}
    upsert_snapshot(spark, str(tmp_path), whole, buckets=64)
    first = files()
    upsert_snapshot(spark, str(tmp_path), whole)  # nothing new
    assert files() == first
    one = {"ja": _lines(spark, [], 1), "tz": _lines(spark, [], 1), "br": _lines(spark, [BR[2]], 9)}
    after = upsert_snapshot(spark, str(tmp_path), one)
    added = {f.split("/bucket=")[1].split("/")[0] for f in files() - first if "/bucket=" in f}
    assert first < files() and len(added) == 1  # of the three applicants' buckets
    assert sorted((r.idCard, r.updated_at.day) for r in after.collect()) == [("001", 3), ("002", 3), ("003", 9)]
    assert_same_bag(current_snapshot(spark, str(tmp_path)).collect(), after.collect())


def test_snapshot_without_reports_is_empty(spark, tmp_path):
    nothing = {feed: _lines(spark, [], 1) for feed in ("ja", "tz", "br")}
    assert upsert_snapshot(spark, str(tmp_path), nothing).count() == 0
    assert current_snapshot(spark, str(tmp_path)) is None
