"""Sequence patterns over monitored event streams (``pattern_events``).

Pattern: one to three *start* events (``id > 2``, other events may lie between
them), then, directly after the last start, a sub-event with ``volume > 10``
(the *middle*), followed later by the first event named ``wah`` (the *end*).
Overlapping matches all appear.

The batch form has no per-stream task. Streams are cut into blocks of event numbers;
inside a block, windows find the event before each middle, the last three starts and the
next ``wah``. What a block needs from the others, the latest three starts and the last event
before it and the first ``wah`` after it, comes from one summary row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table

BLOCK_EVENTS = 1 << 16
MAX_STARTS = 3


def _latest_first(*starts: Column) -> Column:
    """The given starts that exist, at most three."""
    return F.slice(F.filter(F.array(*starts), lambda s: s.isNotNull()), 1, MAX_STARTS)


def _in_blocks(events: DataFrame, block: int) -> DataFrame:
    """Each event with what its own block says: previous event, last starts, next ``wah``."""
    seq = F.col("event_seq")
    e = events.select(
        "stream_id", F.floor(seq / block).alias("_blk"), "event_seq",
        (F.col("is_sub") & F.coalesce(F.col("volume") > 10, F.lit(False))).alias("_middle"),
        F.coalesce(F.col("id") > 2, F.lit(False)).alias("_is_start"), (F.col("name") == "wah").alias("_is_end"),
        F.struct(seq.alias("seq"), F.struct("id", "name", F.coalesce("volume", F.lit(0.0)).alias("volume"))
                 .alias("ev")).alias("_me"))
    w = Window.partitionBy("stream_id", "_blk")
    before = w.orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    after = w.orderBy(seq.desc()).rowsBetween(Window.unboundedPreceding, -1)
    found = F.col("_me")
    for i in range(1, MAX_STARTS + 1):
        # The start before the last start is what the last start itself saw as its last one.
        e = e.withColumn(f"_s{i}", F.last(F.when(F.col("_is_start"), found), True).over(before))
        found = F.col(f"_s{i}")
    return (e.withColumn("_after_start", F.lag("_is_start").over(w.orderBy(seq)))
             .withColumn("_end", F.last(F.when(F.col("_is_end"), F.col("_me")), True).over(after)))


def _from_other_blocks(local: DataFrame) -> DataFrame:
    """Per block: whether the event before it is a start, the latest starts before it, the first ``wah`` after it."""
    seen = _latest_first(F.when(F.col("_is_start"), F.col("_me")), *[F.col(f"_s{i}") for i in range(1, MAX_STARTS + 1)])
    blocks = local.groupBy("stream_id", "_blk").agg(
        F.max(F.struct("event_seq", F.col("_is_start").alias("start"), seen.alias("starts"))).alias("_last"),
        F.min(F.when(F.col("_is_end"), F.col("_me"))).alias("_first_end"))
    starts = F.col("_last.starts")
    blocks = blocks.withColumn("_some", F.size(starts) > 0)
    # Among blocks with starts, this one and the two before it hold the latest three.
    dense = Window.partitionBy("stream_id", "_some").orderBy("_blk")
    none = F.slice(starts, 1, 0)
    latest = F.slice(F.concat(starts, *[F.coalesce(F.lag(starts, i).over(dense), none)
                                        for i in range(1, MAX_STARTS)]), 1, MAX_STARTS)
    blocks = blocks.withColumn("_latest", F.when(F.col("_some"), latest))
    w = Window.partitionBy("stream_id")
    before = w.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    after = w.orderBy(F.col("_blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("stream_id", "_blk", F.lag("_last.start").over(w.orderBy("_blk")).alias("_c_after_start"),
                         F.last("_latest", True).over(before).alias("_c_starts"),
                         F.last("_first_end", True).over(after).alias("_c_end"))


def matches_of_middles(middles: DataFrame) -> DataFrame:
    """One row per match from middles with their starts (latest first) and their end."""
    m = middles.select("*", F.explode(F.sequence(F.lit(1), F.size("starts"))).alias("_n"))
    chosen = F.reverse(F.slice("starts", F.lit(1), F.col("_n")))
    return m.select(
        "stream_id", F.transform(chosen, lambda s: s["seq"]).alias("start_seqs"),
        F.col("middle.seq").alias("middle_seq"), F.col("end.seq").alias("end_seq"),
        F.concat(F.transform(chosen, lambda s: s["ev"]), F.array("middle.ev", "end.ev")).alias("events"))


def pattern_matches_of(events: DataFrame, block: int = BLOCK_EVENTS) -> DataFrame:
    local = _in_blocks(events, block)
    middles = local.where("_middle").join(_from_other_blocks(local), ["stream_id", "_blk"], "inner")
    middles = middles.where(F.coalesce("_after_start", "_c_after_start"))
    here = _latest_first(*[F.col(f"_s{i}") for i in range(1, MAX_STARTS + 1)])
    return matches_of_middles(middles.select(
        "stream_id", F.col("_me").alias("middle"), F.coalesce("_end", "_c_end").alias("end"),
        F.slice(F.concat(here, F.coalesce("_c_starts", F.slice(here, 1, 0))), 1, MAX_STARTS).alias("starts"),
    ).where(F.col("end").isNotNull()))


def pattern_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Matches of start events, a large sub-event right after, then 'wah'."""
    return pattern_matches_of(read_table(spark, sf_dir, "pattern_events"))


PATTERN_MATCHES_SQL = """
WITH e AS (SELECT *, coalesce(id > 2, false) AS st FROM pattern_events),
o AS (SELECT *, lag(event_seq) OVER w AS p_seq, lag(st) OVER w AS p_st FROM e
      WINDOW w AS (PARTITION BY stream_id ORDER BY event_seq)),
s AS (SELECT stream_id, event_seq, id, name, volume,
             row_number() OVER (PARTITION BY stream_id ORDER BY event_seq) AS k FROM e WHERE st),
m AS (SELECT o.stream_id, o.event_seq AS middle_seq, o.id, o.name, o.volume, s.k AS pk,
             (SELECT min(x.event_seq) FROM e x WHERE x.stream_id = o.stream_id AND x.event_seq > o.event_seq
                AND x.name = 'wah') AS end_seq
      FROM o JOIN s ON s.stream_id = o.stream_id AND s.event_seq = o.p_seq
      WHERE o.is_sub AND o.volume > 10 AND o.p_st),
c AS (SELECT m.*, n FROM m, range(1, 4) r(n) WHERE end_seq IS NOT NULL AND pk - n + 1 >= 1),
mm AS (SELECT c.stream_id, c.middle_seq, c.end_seq, c.n, c.id, c.name, c.volume,
              list(s.event_seq ORDER BY s.event_seq) AS start_seqs,
              list({'id': s.id, 'name': s.name, 'volume': coalesce(s.volume, 0.0)} ORDER BY s.event_seq) AS sev
       FROM c JOIN s ON s.stream_id = c.stream_id AND s.k BETWEEN c.pk - c.n + 1 AND c.pk
       GROUP BY ALL)
SELECT mm.stream_id, mm.start_seqs, mm.middle_seq, mm.end_seq,
       list_concat(mm.sev, [{'id': mm.id, 'name': mm.name, 'volume': coalesce(mm.volume, 0.0)},
                            {'id': en.id, 'name': en.name, 'volume': coalesce(en.volume, 0.0)}]) AS events
FROM mm JOIN pattern_events en ON en.stream_id = mm.stream_id AND en.event_seq = mm.end_seq
"""
