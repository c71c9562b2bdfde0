"""Interleave sources so that every stretch of the corpus holds its target mix.

Each source is cut into blocks of about equal text. Its share of the mix gives
every block a release time and a deadline, and in each slot the released block
with the earliest deadline goes next, so that no source is ever a whole block
ahead of or behind its share (Baruah et al., "Proportionate Progress", 1996).
The schedule repeats after as many slots as there are shares. One period is
scheduled, and a join tells every block its slot. Any number of small sources can
share one place in it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dossier.session import checkpointed

#: Characters of text in a block.
BLOCK_CHARS = 200_000
#: Documents whose running length is taken in one window partition.
SUMMED_TOGETHER = 20_000
#: Longest period, which bounds the schedule that is broadcast.
MAX_SLOTS = 5_000
#: Shares that are dealt out in proportion to the sources' text.
DEALT_SHARES = 1_000
#: Key of the share that all sources without a share of their own have together.
OTHERS = object()

#: One period by earliest deadline first. own: a period's sources with their shares; period: all shares.
#: A source's block k is released in slot floor(k * period / share) and due by slot ceil((k + 1) * period / share).
SCHEDULE_SQL = """
aggregate(
  sequence(0L, period - 1),
  named_struct('given', transform(own, s -> 0L), 'slots', array_repeat(named_struct('i', 0, 'turn', 0L), 0)),
  (done, slot) -> element_at(transform(
    array(array_min(filter(
      transform(own, (s, i) -> named_struct(
        'due', ((done.given[i] + 1) * period + s.share - 1) div s.share,
        'i', i,
        'released', (done.given[i] * period) div s.share <= slot)),
      x -> x.released)).i),
    pick -> named_struct(
      'given', transform(done.given, (n, i) -> if(i = pick, n + 1, n)),
      'slots', concat(done.slots, array(named_struct('i', pick, 'turn', done.given[pick]))))), 1),
  done -> done.slots)
"""


def schedule(sources: DataFrame) -> DataFrame:
    """One period for sources (source, share): source, share, period, turn (from 0), slot_in_period."""
    whole = sources.agg(F.array_sort(F.collect_list(F.struct("source", "share"))).alias("own"), F.sum("share").alias("period")).where("period > 0")
    whole = whole.withColumn("period", F.when(F.col("period") <= MAX_SLOTS, F.col("period")).otherwise(
        F.raise_error(F.lit(f"the shares of all sources add up to more than {MAX_SLOTS}; give OTHERS a share")).cast("long")))
    slots = whole.select("own", "period", F.posexplode(F.expr(SCHEDULE_SQL)).alias("slot_in_period", "given"))
    return slots.select(F.col("own")[F.col("given.i")].alias("s"), "period", "given.turn", "slot_in_period").select(
        "s.source", "s.share", "period", "turn", "slot_in_period")


def _size(size: Column | None) -> Column:
    return F.greatest(F.coalesce(F.char_length("text") if size is None else size, F.lit(0)), F.lit(1)).cast("long")


def shares_by_size(docs: DataFrame, size: Column | None = None) -> dict[str | None | object, int]:
    """Shares in proportion to each source's text, so that all sources last to the end of the mix.

    A source has about one share for each thousandth of the text. Those that come to
    less than half a share, however many, have the share of their text together.
    """
    totals = checkpointed(docs.groupBy("source").agg(F.sum(_size(size)).alias("total")))
    whole = totals.agg(F.sum("total")).first()[0] or 0
    large = totals.where(F.col("total") * 2 * DEALT_SHARES >= whole).collect()  # twice DEALT_SHARES at most
    shares = {r["source"]: max(1, round(DEALT_SHARES * r["total"] / whole)) for r in large}
    if rest := whole - sum(r["total"] for r in large):
        shares[OTHERS] = max(1, round(DEALT_SHARES * rest / whole))
    return shares


def mix_sources(docs: DataFrame, shares: Mapping[str | None | object, int] | None = None, block_chars: int = BLOCK_CHARS, size: Column | None = None) -> DataFrame:
    """Give every document (doc_id, source, text, ...) its slot in the mix.

    shares: whole numbers by source, where null (None) is a source of its own. Sources
    not named have one share each or, where OTHERS is given, that share together: their
    documents then come as those of one source would. size: a document's size where it isn't the length of
    its text. Returns all rows and columns and adds mix_block (the block's number
    within its source), mix_release, mix_deadline, mix_slot and mix_place;
    ordering by mix_slot and mix_place gives the mixed corpus. A source's documents
    come in random but fixed order. A document longer than a block uses up several
    blocks. When a source runs out its slots stay empty and the others keep their
    proportions; no row is dropped or repeated. Empty texts count as one character.
    Columns of the input that have these names are replaced.
    """
    docs = docs.drop("mix_block", "mix_release", "mix_deadline", "mix_slot", "mix_place")
    size, share = _size(size), F.lit(1)
    shares = dict(shares or {})
    together = shares.pop(OTHERS, None)
    if named := {k: n for k, n in shares.items() if k is not None}:
        share = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for item in named.items() for x in item]), F.col("source")), share)
    if None in shares:
        share = F.when(F.col("source").isNull(), shares[None]).otherwise(share)
    lane = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # what is scheduled: a source, or all others
    if together is not None:
        own_share = F.col("source").isin(list(named)) if named else F.lit(False)
        own_share = F.coalesce(own_share, F.lit(None in shares))
        lane, share = F.when(own_share, lane).otherwise("*"), F.when(own_share, share).otherwise(together)
    groups = docs.count() // SUMMED_TOGETHER + 1
    draw = F.xxhash64("doc_id", F.lit("mix"))
    own = [lane.alias("lane"), size.alias("size"), draw.alias("draw"), F.pmod(draw, F.lit(groups)).alias("part"), F.col("doc_id")]

    # MAX_SLOTS bounds both broadcasts.
    period = checkpointed(schedule(docs.select("source").distinct().select(lane.alias("source"), share.cast("long").alias("share")).distinct()))
    slots = F.broadcast(period.select(F.col("source").alias("slot_lane"), "turn", "slot_in_period"))
    per_source = F.broadcast(period.where("turn = 0").select(F.col("source").alias("its_lane"), "share", "period"))

    totals = docs.select(*own).groupBy("lane", "part").agg(F.sum("size").alias("total"))
    earlier = totals.select(
        F.col("lane").alias("sum_lane"), F.col("part").alias("sum_part"),
        (F.sum("total").over(Window.partitionBy("lane").orderBy("part")) - F.col("total")).alias("before"))
    running = F.sum("size").over(Window.partitionBy("lane", "part").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1))
    placed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *own).withColumn("running", F.coalesce(running, F.lit(0)))
    placed = placed.join(earlier, (F.col("lane") == F.col("sum_lane")) & (F.col("part") == F.col("sum_part")))
    placed = placed.withColumn("place", F.col("running") + F.col("before")).withColumn("block", F.floor(F.col("place") / block_chars))
    timed = placed.join(per_source, F.col("lane") == F.col("its_lane")).join(
        slots, (F.col("lane") == F.col("slot_lane")) & (F.col("turn") == F.col("block") % F.col("share")))
    return timed.select(
        "doc.*", F.col("block").alias("mix_block"),
        F.expr("(block * period) div share").alias("mix_release"),
        F.expr("((block + 1) * period + share - 1) div share").alias("mix_deadline"),
        F.expr("(block div share) * period + slot_in_period").alias("mix_slot"), F.col("place").alias("mix_place"))
