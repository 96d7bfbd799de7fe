"""Event-time sessions with a watermark, allowed lateness and a late-row side output.

Rows arrive in an order (``arrival_seq``) that differs from event time. Before
each row the watermark is the largest event time seen so far minus a delay. A
row opens ``[ts, ts + gap)``; windows that overlap or touch merge. A session
stays open until ``end - 1 + lateness <= watermark``; a row whose merged window
would already be closed by that rule is rejected (late) and goes to the side
output instead.

Distribution:

* the watermark before every row is a global running maximum in arrival order,
  computed as a two-level scan over blocks of arrival numbers;
* each key's rows are cut into *segments* wherever two consecutive event times
  are more than ``gap`` apart. Windows never reach across such a cut, whatever
  rows are rejected, so segments are independent; they are found from a
  per-(key, gap bucket) summary and folded in arrival order, many segments per
  Arrow batch (``fold_sorted_groups``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.grouped_fold import fold_sorted_groups, group_starts
from rivulet.operators.ordered import keyed_prefix
from rivulet.operators.windows import Agg, floor_to

ARRIVAL_BLOCK = 1 << 16

OUTCOME_SCHEMA = ("kind string, key string, session_start bigint, session_end bigint, joined string, "
                  "arrival_seq bigint, ts bigint, tagged string, revision int, emitted_before bigint")


def with_watermark_before(rows: DataFrame, delay: int, block: int = ARRIVAL_BLOCK) -> DataFrame:
    """Add ``wm``: largest ``ts`` of all earlier rows minus ``delay`` (null for the first)."""
    g = rows.withColumn("_all", F.lit(0))
    out = keyed_prefix(g, ["_all"], [F.col("arrival_seq")], F.floor(F.col("arrival_seq") / block), [],
                       exclusive=[Agg("_max_before", F.col("ts"), "max")])
    return out.withColumn("wm", F.col("_max_before") - F.lit(delay)).drop("_all", "_max_before")


def with_segments(rows: DataFrame, gap: int) -> DataFrame:
    """Add ``segment``: rows of a key further than ``gap`` apart in time never share one."""
    buckets = (rows.withColumn("_b", floor_to(F.col("ts"), gap))
                   .groupBy("key", "_b").agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi")))
    order = Window.partitionBy("key").orderBy("_b")
    starts = F.when(F.lag("_hi").over(order).isNull(), 1).when(
        F.col("_lo") - F.lag("_hi").over(order) > gap, 1).otherwise(0)
    seg = (buckets.withColumn("_new", starts)
                  .withColumn("segment", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                  .select("key", "_b", "segment"))
    return (rows.withColumn("_b", floor_to(F.col("ts"), gap))
                .join(seg, ["key", "_b"], "inner").drop("_b"))


def session_fold(gap: int, lateness: int):
    """Fold for ``fold_sorted_groups`` over (key, segment) groups in arrival order.

    Emits rows of ``OUTCOME_SCHEMA``: ``kind`` is ``session`` (final sessions),
    ``rejected`` (late rows) or ``firing`` (every time a session fires: when
    the watermark first passes its end, again when a late row joins it, and at
    the end of input for sessions that never fired).
    """

    def fold(batch: pd.DataFrame) -> pd.DataFrame:
        out: list[dict] = []
        bounds = np.flatnonzero(group_starts(batch, ["key", "segment"])).tolist() + [len(batch)]
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            fold_group(batch.iloc[lo:hi], out)
        columns = [c.split()[0] for c in OUTCOME_SCHEMA.split(", ")]
        return pd.DataFrame({c: pd.Series([r.get(c) for r in out], dtype=object) for c in columns})

    def fold_group(pdf: pd.DataFrame, out: list[dict]) -> None:
        key = pdf["key"].iloc[0]
        sessions: list[dict] = []  # those that still take rows

        def emit_firing(s: dict, before) -> None:
            s["revision"] += 1
            out.append({"kind": "firing", "key": key, "session_start": s["start"],
                        "session_end": s["end"], "joined": _joined(s["values"]),
                        "revision": s["revision"], "emitted_before": before})

        def emit_final(s: dict) -> None:
            out.append({"kind": "session", "key": key, "session_start": s["start"],
                        "session_end": s["end"], "joined": _joined(s["values"])})

        for seq, ts, value, wm in zip(pdf["arrival_seq"].to_numpy(), pdf["ts"].to_numpy(),
                                      pdf["value"].to_numpy(dtype=object), pdf["wm"].to_numpy(dtype=object)):
            seq, ts = int(seq), int(ts)
            has_wm = wm is not None and not (isinstance(wm, float) and np.isnan(wm))
            if has_wm:
                wm = int(wm)
                for s in sessions:
                    if not s["fired"] and s["end"] - 1 <= wm:
                        s["fired"] = True
                        emit_firing(s, seq)
                    if s["end"] - 1 + lateness <= wm:
                        emit_final(s)
                sessions = [s for s in sessions if s["end"] - 1 + lateness > wm]
            lo, hi = ts, ts + gap
            hits = [s for s in sessions if s["start"] <= hi and lo <= s["end"]]
            start = min([lo] + [s["start"] for s in hits])
            end = max([hi] + [s["end"] for s in hits])
            if has_wm and end - 1 + lateness <= wm:
                out.append({"kind": "rejected", "key": key, "arrival_seq": seq, "ts": ts,
                            "tagged": None if value is None else "rejected_" + str(value)})
                continue
            merged = {"start": start, "end": end,
                      "fired": any(s["fired"] for s in hits),
                      "revision": max([0] + [s["revision"] for s in hits]),
                      "values": [v for s in hits for v in s["values"]] + [(seq, value)]}
            sessions = [s for s in sessions if not any(s is h for h in hits)] + [merged]
            if merged["fired"]:
                emit_firing(merged, seq)
        for s in sessions:
            if not s["fired"]:
                emit_firing(s, None)
            emit_final(s)

    return fold


def _joined(values: list) -> str:
    """Non-null values joined by '-' in arrival order; the session end is the
    largest event time plus the gap by construction of the merge."""
    return "-".join(str(v) for _, v in sorted(values, key=lambda x: x[0]) if v is not None)


def late_sessions(rows: DataFrame, gap: int, delay: int, lateness: int,
                  block: int = ARRIVAL_BLOCK) -> DataFrame:
    """All outcomes (sessions, rejected rows, firings) of the late-session rule."""
    staged = with_segments(with_watermark_before(rows.select("arrival_seq", "key", "value", "ts"),
                                                 delay, block), gap)
    return fold_sorted_groups(staged, ["key", "segment"], ["arrival_seq"], session_fold(gap, lateness),
                              OUTCOME_SCHEMA)
