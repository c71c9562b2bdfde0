"""Profile snapshot kept current by merging each run's newest reports by identity.

The snapshot folder holds two tables, both dealt into buckets by a hash of idCard:

* ``state/v=N/bucket=B``: per (feed, idCard) the newest usable report seen so far
  (landing time, line, file and the profile columns decoded from it);
* ``table/v=N/bucket=B``: one profile row per idCard present in all three feeds.

A run writes new versions of only those buckets in which one of its reports is
newer than what the state holds. ``buckets/v=N`` then names the version in which
each bucket is current. It is written last, so a failed run leaves the previous
snapshot as it was, and a run that brings nothing new writes nothing.

The newest report is the greatest (landed_at, line). Any split of the files into
runs, in any order, therefore ends in the same state as one run over everything.
Runs on one folder must follow one another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from dossier.operators import applicants as A
from dossier.operators.reports import br_reports, ja_reports, tz_reports
from dossier.schemas import PROFILE_DDL
from dossier.session import checkpointed

#: Buckets of a new snapshot; one that exists keeps its number.
BUCKETS = 256
STATE_COLUMNS = ["feed", "idCard", "landed_at", "line", "file_name", "f_ja", "f_tz", "f_br"]
TABLE_DDL = f"{PROFILE_DDL}, updated_at TIMESTAMP_NTZ"


def _versions(spark: SparkSession, folder: str, complete: bool = True) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and (not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            found.append(int(name[2:]))
    return sorted(found)


def _current_buckets(spark: SparkSession, folder: str) -> tuple[int | None, dict[int, int]]:
    """The number of buckets of the snapshot and the version in which each one that holds reports is current."""
    versions = _versions(spark, f"{folder}/buckets")
    if not versions:
        return None, {}
    rows = spark.read.parquet(f"{folder}/buckets/v={versions[-1]}").collect()  # one small row a bucket
    return rows[0]["buckets"], {r["bucket"]: r["version"] for r in rows}


def _read_buckets(spark: SparkSession, folder: str, schema: StructType, current: dict[int, int]) -> DataFrame:
    """Rows of the given {bucket: version}; other buckets and versions are not read."""
    by_version: dict[int, list[int]] = {}
    for bucket, version in current.items():
        by_version.setdefault(version, []).append(bucket)
    if not by_version:
        return spark.createDataFrame([], schema)
    wanted = F.lit(False)
    for version, buckets in by_version.items():
        wanted = wanted | ((F.col("v") == version) & F.col("bucket").isin(buckets))
    placed = StructType(schema.fields).add("v", IntegerType()).add("bucket", IntegerType())
    rows = spark.read.schema(placed).option("basePath", folder).parquet(*[f"{folder}/v={v}" for v in by_version])
    return rows.where(wanted).select(*schema.names)


def _write_buckets(rows: DataFrame, folder: str, version: int, bucket: Column) -> None:
    # Rebalancing keeps a bucket's files few and splits a bucket that is large for one task.
    rows.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{folder}/v={version}")


def _touched(rows: DataFrame, bucket: Column) -> set[int]:
    return {r["bucket"] for r in rows.select(bucket.alias("bucket")).distinct().collect()}


def _table(spark: SparkSession, folder: str, current: dict[int, int]) -> DataFrame:
    return _read_buckets(spark, f"{folder}/table", StructType.fromDDL(TABLE_DDL), current)


def current_snapshot(spark: SparkSession, folder: str) -> DataFrame | None:
    """The profile table as the last complete run left it, or None before any run brought a report."""
    current = _current_buckets(spark, folder)[1]
    return _table(spark, folder, current) if current else None


def upsert_snapshot(spark: SparkSession, folder: str, lines: dict[str, DataFrame], buckets: int = BUCKETS) -> DataFrame:
    """Merge the newest usable reports of ``lines`` ({'ja', 'tz', 'br'} -> landed lines) into the snapshot.

    buckets: for a new snapshot; choose it so that a usual run touches few of them.
    """
    held_buckets, current = _current_buckets(spark, folder)
    buckets = held_buckets or buckets
    bucket = F.pmod(F.xxhash64("idCard"), F.lit(buckets)).cast("int")
    stacked = A.feed_lines(ja_reports(lines["ja"]), tz_reports(lines["tz"]), br_reports(lines["br"]),
                           extra=A.profile_features())
    fresh = checkpointed(A.latest_per_applicant(stacked).select(*STATE_COLUMNS))

    def state_of(found: set[int]) -> DataFrame:
        return _read_buckets(spark, f"{folder}/state", fresh.schema, {b: v for b, v in current.items() if b in found})

    known = state_of(_touched(fresh, bucket)).select("feed", "idCard", F.struct("landed_at", "line").alias("known"))
    newer = checkpointed(fresh.join(known, ["feed", "idCard"], "left").where(
        F.col("known").isNull() | (F.struct("landed_at", "line") > F.col("known"))).select(*STATE_COLUMNS))
    if changed := _touched(newer, bucket):
        # What a failed run left half-written is never read; its number is not used again.
        taken = [v for part in ("state", "table", "buckets") for v in _versions(spark, f"{folder}/{part}", complete=False)]
        version = max(taken, default=0) + 1
        state = state_of(changed).join(newer, ["feed", "idCard"], "left_anti").unionByName(newer)
        _write_buckets(state, f"{folder}/state", version, bucket)
        current = current | dict.fromkeys(changed, version)
        profiles = A.snapshot_rows(state_of(changed)).withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz"))
        _write_buckets(profiles, f"{folder}/table", version, bucket)
        spark.createDataFrame([(buckets, b, v) for b, v in current.items()], "buckets INT, bucket INT, version INT").coalesce(1) \
            .write.parquet(f"{folder}/buckets/v={version}")
    return _table(spark, folder, current)
