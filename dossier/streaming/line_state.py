"""Distinct lines as streaming state that holds a digest of each line, never its text.

Copies of a line are first combined within the batches that a task reads, so a
line that makes up much of a feed reaches its state as a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: landed is the arrival's time as text, which sorts as the times do.
ARRIVALS = "digest BINARY, line STRING, landed STRING, file_name STRING, copies BIGINT"
FIRST_ARRIVAL = "landed STRING, file_name STRING, copies BIGINT"


def combine_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for the copies of a line in a batch: its earliest arrival and their number."""
    for batch in batches:
        ordered = batch.sort_values(["landed", "file_name"])
        copies = ordered.groupby("digest", sort=False)["digest"].transform("size")
        yield ordered.assign(copies=copies).drop_duplicates("digest")


def update_first_arrival(key: tuple[bytes], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge new arrivals of one line into its state. The line's text is passed on only when it is new."""
    known, text = state.getOption, None
    first, copies = (known[:2], known[2]) if known else (None, 0)
    for part in parts:
        arrivals = list(zip(part["landed"].tolist(), part["file_name"].tolist(), strict=True))
        if known is None and text is None and arrivals:
            text = part["line"].iloc[0]
        first = min([*arrivals, first] if first else arrivals, default=None)
        copies += int(part["copies"].sum())
    state.update((*first, copies))
    yield pd.DataFrame({"digest": [key[0]], "line": [text], "landed": [first[0]], "file_name": [first[1]], "copies": [copies]})


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Changed lines of a stream (file_name, landed_at, line): digest, line (null once passed on), landed_at, file_name, copies."""
    arrivals = lines.select(
        F.unhex(F.sha2("line", 256)).alias("digest"), "line", F.col("landed_at").cast("string").alias("landed"), "file_name")
    changed = arrivals.mapInPandas(combine_copies, ARRIVALS).groupBy("digest").applyInPandasWithState(
        update_first_arrival, ARRIVALS, FIRST_ARRIVAL, "update", GroupStateTimeout.NoTimeout)
    return changed.select("digest", "line", F.col("landed").cast("timestamp_ntz").alias("landed_at"), "file_name", "copies")
