"""Who a report is about, even where its identity number is missing or damaged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.session import checkpointed

WELL_FORMED = r"^[0-9]{17}[0-9X]\z"
#: Tasks that the reports of one mobile are spread over.
SPREAD = 32


def resolve_identities(reports: DataFrame) -> DataFrame:
    """Add person_id and method to reports with idCard and mobile; every report is kept.

    'exact': the identity number is well formed (17 digits and a digit or X).
    'cleaned': it is once white space around it is removed and a final x is
    made X. 'mobile': all reports of the same mobile that are 'exact' or
    'cleaned' name one person, and there is at least one. 'none': person_id is
    null. Missing mobiles link nothing.

    Only reports without a number of their own are joined, with the few mobiles
    they name. Each of these mobiles is repeated for a fixed number of tasks
    that its reports are dealt to, so a mobile that very many reports share is
    not gathered in one.
    """
    cleaned = F.regexp_replace(F.regexp_replace("idCard", r"(?U)^\s+|\s+\z", ""), r"x\z", "X")
    method = F.when(F.col("idCard").rlike(WELL_FORMED), F.lit("exact")).when(cleaned.rlike(WELL_FORMED), F.lit("cleaned"))
    told = reports.withColumn("method", method).withColumn("person_id", F.when(F.col("method").isNotNull(), cleaned))
    told = checkpointed(told.withColumn("share", F.when(F.col("method").isNull(), F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)))))
    owners = told.where("mobile IS NOT NULL").groupBy("mobile").agg(
        F.min("person_id").alias("owner"), F.max("person_id").alias("other"), F.count_if(F.col("method").isNull()).alias("open"))
    owners = owners.where("open > 0 AND owner = other").select("mobile", "owner", F.explode(F.expr(f"sequence(0L, {SPREAD - 1}L)")).alias("share"))
    found = told.where("method IS NULL").join(owners, ["mobile", "share"], "left").withColumn("person_id", F.col("owner"))
    found = found.withColumn("method", F.when(F.col("owner").isNotNull(), F.lit("mobile")).otherwise(F.lit("none")))
    columns = [*reports.columns, "person_id", "method"]
    return told.where("method IS NOT NULL").select(*columns).unionByName(found.select(*columns))
