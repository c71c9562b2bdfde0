"""Bounded-memory heavy hitters (Misra-Gries summaries, merged across partitions).

Each partition keeps at most ``k`` counters per group: after every batch of
rows, the (k+1)-th largest count is taken off all of them. Summaries merge by adding counters
and subtracting the (k+1)-th largest sum again, so the final counters
underestimate every key by at most N/(k+1) (Agarwal et al., "Mergeable
Summaries", PODS 2012). Only summaries are shuffled, never the raw keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_DDL = "grp STRING, key STRING, cnt BIGINT"


def _partition_summaries(k: int):
    def summarise(batches):
        import pandas as pd

        counters: dict[str, pd.Series] = {}
        for batch in batches:
            for grp, keys in batch.groupby("grp", sort=False)["key"]:
                counts = keys.value_counts()
                if grp in counters:
                    counts = counts.add(counters[grp], fill_value=0).astype("int64")
                if len(counts) > k:
                    counts = counts - counts.nlargest(k + 1).iloc[-1]
                counters[grp] = counts[counts > 0]
        for grp, counts in counters.items():
            yield pd.DataFrame({"grp": grp, "key": counts.index, "cnt": counts.to_numpy()})
    return summarise


def heavy_hitters(rows: DataFrame, k: int = 1000) -> DataFrame:
    """rows: grp, key (non-null). Returns grp, key, est for the merged summary's counters.

    est underestimates the true count by at most N_grp/(k+1).
    """
    summaries = rows.select("grp", "key").mapInPandas(_partition_summaries(k), SUMMARY_DDL)
    merged = summaries.groupBy("grp", "key").agg(F.sum("cnt").alias("cnt"))
    w = Window.partitionBy("grp").orderBy(F.col("cnt").desc(), F.col("key"))
    top = merged.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k + 1)
    cut = F.max(F.when(F.col("r") == k + 1, F.col("cnt"))).over(Window.partitionBy("grp"))  # over at most k + 1 rows
    return top.withColumn("cut", F.coalesce(cut, F.lit(0))).where(F.col("cnt") > F.col("cut")).select(
        "grp", "key", F.col("cnt").cast("double").alias("est"))
