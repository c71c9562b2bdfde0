"""Queries that plain SQL can state, against DuckDB running that SQL over the same tables."""

import duckdb
import pytest

from dossier.operators.quality import REPEATED_LINES_SQL
from dossier.plans import batch_jobs
from dossier.sources.lines import ALL_FEED_TABLES, REPORT_LINES_SQL, scan_report_lines

from .bags import assert_same_bag


def duck(folder, sql):
    con = duckdb.connect()
    for t in ALL_FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_report_lines_sql(spark, folder):
    assert_same_bag(scan_report_lines(spark, folder).collect(), duck(folder, REPORT_LINES_SQL))


def test_repeated_lines_sql(spark, folder):
    assert_same_bag(batch_jobs.duplicate_lines_report(spark, folder).collect(), duck(folder, REPEATED_LINES_SQL))
