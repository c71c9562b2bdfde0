"""Landed feed lines as a DataFrame of (file_name, landed_at, line).

A feed is a folder of text files, one JSON document per line; a file's
modification time is when it landed. The same shape can also come from a
table that already holds the lines (Parquet with the three columns). Every
job downstream takes this DataFrame, so batch files, line tables and streams
share one code path.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions.json import is_blank, strip_trailing_cr

LINE_COLUMNS = ["file_name", "landed_at", "line"]
LINE_DDL = "file_name STRING, landed_at TIMESTAMP, line STRING"

BATCH_FEEDS = {"ja": "ja_feed", "tz": "tz_feed", "br": "br_feed"}
STREAM_FEEDS = {"ja": "ja_stream_feed", "tz": "tz_stream_feed", "br_intent": "br_intent_feed", "br_special": "br_special_feed"}
JSON_FEED_TABLES = ["ja_feed", "tz_feed", "br_feed", "ja_stream_feed", "tz_stream_feed", "br_intent_feed", "br_special_feed"]
ALL_FEED_TABLES = JSON_FEED_TABLES + ["profile_csv_lines"]


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of landed lines; only the three line columns are read."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def read_feed(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return read_line_table(spark, table_path(tables_dir, table))


def relative_file_name(file_path: F.Column, root: str) -> F.Column:
    """Path of a file relative to the feed root, whatever the URI scheme."""
    root_path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/")
    pattern = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://[^/]*)?" + re.escape(root_path) + r"/(.*)$"
    return F.regexp_extract(file_path, pattern, 1)


def with_file_columns(raw: DataFrame, root: str) -> DataFrame:
    """Turn a text-source DataFrame into landed lines using its file metadata."""
    return raw.select(
        relative_file_name(F.col("_metadata.file_path"), root).alias("file_name"),
        # Landing time as a wall-clock value, like the line tables store it.
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("line"),
    )


def read_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """All text files under ``root`` (subfolders included) as landed lines."""
    raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
    return with_file_columns(raw, root)


def report_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines, raw text kept except for one trailing carriage return."""
    return lines.where(~is_blank(F.col("line"))).withColumn("line", strip_trailing_cr(F.col("line")))


# The same selection in plain SQL over the seven tables (views named as the tables).
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
REPORT_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS feed, file_name, landed_at, "
    f"CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line "
    f"FROM {t} WHERE trim(line, {_WS}) <> ''"
    for t in JSON_FEED_TABLES
)


def scan_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank line of the seven JSON feed tables, with its feed and file."""
    parts = [report_lines(read_feed(spark, tables_dir, t)).select(F.lit(t).alias("feed"), *LINE_COLUMNS) for t in JSON_FEED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
