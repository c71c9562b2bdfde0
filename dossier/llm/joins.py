"""Joins that keep texts where they are while the other side is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most ids that are sent to every executor: about 16 MB. More ids are joined by a shuffle.
SENT_IDS = 1_000_000


def by_ids(texts: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The texts whose key is among the ids (one column, named like the key), or with left_anti the others."""
    ids = ids.distinct()
    return texts.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, ids.columns[0], how)
