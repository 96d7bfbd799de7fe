"""Stateful stream forms built on ``applyInPandasWithState``.

State is kept per key in Spark's state store (checkpointed with the query), and
each function sorts a key's rows of the micro-batch by their arrival number
before folding, so results do not depend on how a batch is split into chunks.
Rows of one key must arrive in increasing arrival number across micro-batches,
which holds for sources that deliver a key's records in order (one partition
per key of a message topic).
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.plans.patterns import matches_of_middles
from rivulet.session import ship_library

PART_SCHEMA = ("stream_id bigint, is_end boolean, end_no bigint, "
               "events array<struct<seq:bigint,id:int,name:string,volume:double>>")


def _ev(row) -> tuple:
    vol = row.volume
    return (int(row.event_seq), None if pd.isna(row.id) else int(row.id),
            None if row.name is None or (isinstance(row.name, float) and pd.isna(row.name)) else row.name,
            0.0 if vol is None or pd.isna(vol) else float(vol))


def _pattern_fold(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (stream_id,) = key
    after_start, starts, end_no, awaited = (json.loads(state.get[0]) if state.exists else (False, [], 0, False))
    rows = pd.concat(list(chunks), ignore_index=True).sort_values("event_seq", kind="stable")
    out = []
    for r in rows.itertuples(index=False):
        ev = _ev(r)
        if awaited and ev[2] == "wah":
            out.append((stream_id, True, end_no, [ev]))
            end_no, awaited = end_no + 1, False
        if r.is_sub and ev[3] > 10 and after_start:
            out.append((stream_id, False, end_no, [*map(tuple, starts), ev]))
            awaited = True
        after_start = ev[1] is not None and ev[1] > 2
        if after_start:
            starts = [*starts, ev][-3:]
    state.update((json.dumps([after_start, starts, end_no, awaited]),))
    yield pd.DataFrame(out, columns=["stream_id", "is_end", "end_no", "events"])


def pattern_parts_stream(events: DataFrame) -> DataFrame:
    """Stream form of the pattern: middles with their starts, and the ends they wait for.

    A middle is emitted at once with the number of the end that will complete it, so the
    state of a stream is its last three starts and a counter, however long an end takes.
    ``matches_of_parts`` puts the emitted parts together.
    """
    ship_library(events.sparkSession)
    cols = events.select("stream_id", "event_seq", "id", "name", "is_sub", "volume")
    return cols.groupBy("stream_id").applyInPandasWithState(
        _pattern_fold, PART_SCHEMA, "state string", "append", GroupStateTimeout.NoTimeout)


def matches_of_parts(parts: DataFrame) -> DataFrame:
    """The matches among stored parts of ``pattern_parts_stream``."""
    events = F.transform("events", lambda e: F.struct(e["seq"].alias("seq"), F.struct(
        e["id"].alias("id"), e["name"].alias("name"), e["volume"].alias("volume")).alias("ev")))
    parts = parts.select("stream_id", "end_no", "is_end", F.reverse(events).alias("_e"))
    ends = parts.where("is_end").select("stream_id", "end_no", F.col("_e")[0].alias("end"))
    middles = parts.where("not is_end").select("stream_id", "end_no", F.col("_e")[0].alias("middle"),
                                               F.slice("_e", 2, 3).alias("starts"))
    return matches_of_middles(middles.join(ends, ["stream_id", "end_no"]))


SESSION_OUT = ("kind string, key string, session_start bigint, session_end bigint, joined string, "
               "arrival_seq bigint, ts bigint, tagged string")


def late_sessions_stream(rows: DataFrame, gap: int, delay_ms: int, lateness: int) -> DataFrame:
    """Stream form of the late-session rule with Spark's micro-batch watermark.

    The watermark (largest event time of earlier micro-batches minus the delay)
    is read inside the fold; rows arrive even when late (no event-time timeout),
    so they can be rejected to the side output (``kind = 'rejected'``). A session
    is emitted (``kind = 'session'``) once the watermark closes it for good.
    With one row per micro-batch this is exactly the row-by-row rule.
    """
    ship_library(rows.sparkSession)
    staged = (rows.withColumn("_event_time", F.timestamp_millis("ts"))
                  .withWatermark("_event_time", f"{delay_ms} milliseconds")
                  .select("arrival_seq", "key", "value", "ts", "_event_time"))

    def fold(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (k,) = key
        sessions = json.loads(state.get[0]) if state.exists else []
        pdf = pd.concat(list(chunks), ignore_index=True).sort_values("arrival_seq", kind="stable")
        wm = state.getCurrentWatermarkMs()
        # Event-time windows are closed against the stream's watermark.
        wm = None if wm is None or wm <= 0 else int(wm)
        out = []
        live = []
        for s in sessions:
            if wm is not None and s["end"] - 1 + lateness <= wm:
                out.append({"kind": "session", "key": k, "session_start": s["start"],
                            "session_end": s["end"], "joined": _join(s["values"])})
            else:
                live.append(s)
        for r in pdf.itertuples(index=False):
            ts = int(r.ts)
            hits = [s for s in live if s["start"] <= ts + gap and ts <= s["end"]]
            start = min([ts] + [s["start"] for s in hits])
            end = max([ts + gap] + [s["end"] for s in hits])
            if wm is not None and end - 1 + lateness <= wm:
                out.append({"kind": "rejected", "key": k, "arrival_seq": int(r.arrival_seq), "ts": ts,
                            "tagged": None if r.value is None else "rejected_" + str(r.value)})
                continue
            merged = {"start": start, "end": end,
                      "values": [v for s in hits for v in s["values"]] + [[int(r.arrival_seq), r.value]]}
            live = [s for s in live if not any(s is h for h in hits)] + [merged]
        state.update((json.dumps(live),))
        cols = [c.split()[0] for c in SESSION_OUT.split(", ")]
        yield pd.DataFrame({c: pd.Series([o.get(c) for o in out], dtype=object) for c in cols})

    return staged.groupBy("key").applyInPandasWithState(
        fold, SESSION_OUT, "sessions string", "append", GroupStateTimeout.NoTimeout)


def open_sessions(spark, checkpoint: str) -> DataFrame:
    """Sessions still open in a late-session stream's state (read from its checkpoint).

    Idle keys are not called again until they receive rows, so the final result
    of a finished input is the emitted sessions plus these.
    """
    state = spark.read.format("statestore").load(checkpoint)
    parsed = state.select(
        F.col("key.key").alias("key"),
        F.explode(F.from_json(F.col("value.groupState.sessions"),
                              "array<struct<start:bigint,end:bigint,values:array<array<string>>>>")).alias("s"))
    joined = F.array_join(F.transform(
        F.array_sort(F.transform("s.values", lambda v: F.struct(v[0].cast("bigint").alias("seq"),
                                                                 v[1].alias("value")))),
        lambda x: x["value"]), "-")
    return parsed.select(F.lit("session").alias("kind"), "key", F.col("s.start").alias("session_start"),
                         F.col("s.end").alias("session_end"), joined.alias("joined"))


def _join(values: list) -> str:
    return "-".join(str(v) for _, v in sorted(values, key=lambda x: x[0]) if v is not None)



CHANGELOG_SCHEMA = "kafka_offset bigint, change_no int, is_add boolean, name string, total bigint"


def _changelog_fold(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (name,) = key
    total = int(state.get[0]) if state.exists else 0
    pdf = pd.concat(list(chunks), ignore_index=True).sort_values("kafka_offset", kind="stable")
    out = []
    for offset in pdf["kafka_offset"].tolist():
        if total == 0:
            out.append((int(offset), 1, True, name, 1))
        else:
            out.append((int(offset), 1, False, name, total))
            out.append((int(offset), 2, True, name, total + 1))
        total += 1
    state.update((total,))
    yield pd.DataFrame(out, columns=["kafka_offset", "change_no", "is_add", "name", "total"])


def name_changelog_stream(accepted: DataFrame) -> DataFrame:
    """Stream form of the per-name retract changelog: state holds each name's last total.

    ``accepted`` has ``kafka_offset`` and ``name`` (strictly parsed messages);
    offsets of one name must arrive in increasing order across micro-batches.
    """
    ship_library(accepted.sparkSession)
    return accepted.select("kafka_offset", "name").groupBy("name").applyInPandasWithState(
        _changelog_fold, CHANGELOG_SCHEMA, "total long", "append", GroupStateTimeout.NoTimeout)


TTL_SCHEMA = ("line_id bigint, pos int, key string, value int, running_min int, count bigint, "
              "running_sum bigint")


def _ttl_fold(ttl: int):
    def fold(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (k,) = key
        if state.exists:
            mn, min_write, cnt, sm, last = state.get
        else:
            mn = min_write = cnt = sm = last = None
        pdf = pd.concat(list(chunks), ignore_index=True).sort_values(["line_id", "pos"], kind="stable")
        out = []
        for r in pdf.itertuples(index=False):
            clock, v = int(r.clock), int(r.value)
            # Minimum: expires ttl after its last write; only new minima write.
            if mn is not None and clock - min_write >= ttl:
                mn = None
            if mn is None or v < mn:
                mn, min_write = v, clock
            # Count and map sum: every pair writes, so both expire after a pause of ttl.
            if last is None or clock - last >= ttl:
                cnt, sm = 0, 0
            cnt, sm, last = cnt + 1, sm + v, clock
            out.append((int(r.line_id), int(r.pos), k, v, mn, cnt, sm))
        state.update((mn, min_write, cnt, sm, last))
        yield pd.DataFrame(out, columns=["line_id", "pos", "key", "value", "running_min", "count",
                                         "running_sum"])

    return fold


def ttl_state_stream(pairs: DataFrame, ttl_micros: int = 10_000_000) -> DataFrame:
    """Stream form of the per-key state with a time to live, on the arrival clock.

    Keyed value state holds the running minimum (expiring ``ttl`` after its last
    write), and the running count and map-entry sum (expiring after a pause of
    ``ttl``). ``pairs`` has line_id, pos, key, value and ``clock`` (arrival time
    in microseconds); each key's pairs must arrive in order across micro-batches.
    """
    ship_library(pairs.sparkSession)
    return pairs.select("line_id", "pos", "key", "value", "clock").groupBy("key").applyInPandasWithState(
        _ttl_fold(ttl_micros), TTL_SCHEMA,
        "mn int, min_write long, cnt long, sm long, last long", "append", GroupStateTimeout.NoTimeout)
