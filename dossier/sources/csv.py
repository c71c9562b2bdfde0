"""Headerless profile CSV: parse, append, export and a lossless preset.

Three dialects are in play:

* ``parse_profile_lines`` reads lines as the profile files were written:
  commas, double quotes, backslash-escaped quotes, an unquoted empty field is
  null and a quoted empty field ``""`` is the empty string. Spaces are kept.
* The default Spark reader and writer (``append_csv``, ``export_csv``), as
  earlier runs used them: '' and null both read back as null and the writer
  strips edge spaces.
* ``LOSSLESS`` options keep null apart from '', edge spaces, quotes and line
  breaks, at the price of files that cannot be split on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions.json import is_blank
from dossier.schemas import PROFILE_COLUMNS, PROFILE_DDL

# A null marker no profile value uses, so an unquoted empty field reads as
# null while a quoted "" reads as the empty string.
_NO_NULL_TEXT = "\u0000\u0001null\u0001\u0000"
PROFILE_LINE_OPTIONS = {"nullValue": _NO_NULL_TEXT, "emptyValue": ""}

LOSSLESS_WRITE = {
    "nullValue": "\\N",
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
LOSSLESS_READ = {
    "nullValue": "\\N",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def parse_profile_lines(lines: DataFrame, ddl: str = PROFILE_DDL, options: dict | None = None, keep: list[str] | None = None) -> DataFrame:
    """Ten named columns from non-blank CSV lines, beside the kept ones; short lines are padded with nulls, extra fields dropped."""
    opts = PROFILE_LINE_OPTIONS if options is None else options
    cols = [c.split()[0] for c in ddl.split(",")]
    return lines.where(~is_blank(F.col("line"))).select(*(keep or []), F.from_csv(F.col("line"), ddl, opts).alias("r")).select(
        *(keep or []), *[F.col(f"r.{c}") for c in cols])


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").text(folder).select(F.col("value").alias("line"))


def scan_profile_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Profile CSV files of a folder, with '' kept apart from null."""
    return parse_profile_lines(read_text_lines(spark, folder))


def read_profile_csv_default(spark: SparkSession, folder: str) -> DataFrame:
    """The folder as Spark's default CSV reader sees it, with the ten profile names."""
    return parse_profile_lines(read_text_lines(spark, folder), options={})


def read_stripped_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's rows with edge spaces stripped from every value and empty ones null."""
    rows = read_profile_csv_default(spark, folder)
    return rows.select(*[F.nullif(F.trim(c), F.lit("")).alias(c) for c in rows.columns])


def append_csv(df: DataFrame, folder: str, options: dict | None = None) -> None:
    """Append rows as headerless CSV files; existing files are never rewritten."""
    df.write.mode("append").options(**(options or {})).csv(folder)


def _hadoop_files(spark: SparkSession, folder: str) -> set[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return set()
    found = set()
    it = fs.listFiles(path, True)
    while it.hasNext():
        p = it.next().getPath()
        name = p.getName()
        if not name.startswith((".", "_")):
            found.add(p.toString())
    return found


def export_csv(spark: SparkSession, source: str, destination: str, files: int = 1) -> DataFrame:
    """Rewrite the CSV files of ``source`` as ``files`` files appended to ``destination``.

    The source is only read. Uses the default CSV reader and writer, so ''
    and null merge and edge spaces are stripped. Returns this run's files
    read back. The row count is unchanged; with ``files=1`` one task writes
    everything, so keep the count in line with the data size.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    before = _hadoop_files(spark, destination)
    rows = read_profile_csv_default(spark, source)
    append_csv(rows.repartition(files), destination)
    written = sorted(_hadoop_files(spark, destination) - before)
    if not written:
        return spark.createDataFrame([], PROFILE_DDL)
    return spark.read.schema(PROFILE_DDL).csv(written)


def count_files(spark: SparkSession, folder: str) -> int:
    return len(_hadoop_files(spark, folder))


def write_lossless(df: DataFrame, folder: str) -> None:
    df.write.mode("append").options(**LOSSLESS_WRITE).csv(folder)


def read_lossless(spark: SparkSession, folder: str, ddl: str = PROFILE_DDL) -> DataFrame:
    return spark.read.schema(ddl).options(**LOSSLESS_READ).csv(folder)


__all__ = [
    "PROFILE_COLUMNS", "parse_profile_lines", "scan_profile_csv", "read_profile_csv_default", "read_stripped_profile", "append_csv",
    "export_csv", "write_lossless", "read_lossless", "count_files",
]
