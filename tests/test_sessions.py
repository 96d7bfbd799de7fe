import pandas as pd

from rivulet.operators.lateness import late_sessions
from rivulet.plans import sessions
from rivulet.sources.tables import read_table
from tests.support import sf_dir

BASE = 1_000_000_000_000


def _rows(spark, rows):
    return spark.createDataFrame(
        [(i, k, v, BASE + t) for i, (k, v, t) in enumerate(rows, start=1)],
        "arrival_seq bigint, key string, value string, ts bigint")


def test_known_sequence(spark):
    # One row per step: a1, a2, a3, a4, b5, b6, then a row far too late.
    rows = [("a", "1", 50000), ("a", "2", 54000), ("a", "3", 79900), ("a", "4", 115000),
            ("b", "5", 100000), ("b", "6", 108000), ("c", "7", 1000)]
    out = late_sessions(_rows(spark, rows), 10_000, 5_000, 1_000, block=2)
    final = {(r.key, r.joined) for r in out.where("kind = 'session'").collect()}
    assert final == {("a", "1-2"), ("a", "3"), ("a", "4"), ("b", "5-6")}
    rejected = [(r.key, r.tagged) for r in out.where("kind = 'rejected'").collect()]
    assert rejected == [("c", "rejected_7")]
    firings = sorted((r.key, r.joined, r.revision) for r in out.where("kind = 'firing'").collect())
    assert ("b", "5", 1) in firings and ("b", "5-6", 2) in firings


def _model(pdf: pd.DataFrame, gap=10_000, delay=5_000, late=1_000):
    """Straightforward single-pass model over all keys at once."""
    pdf = pdf.sort_values("arrival_seq")
    live: dict = {}
    closed: list = []
    rejected = []
    max_ts = None
    for r in pdf.itertuples():
        wm = None if max_ts is None else max_ts - delay
        ss = live.setdefault(r.key, [])
        if wm is not None:
            for s in [s for s in ss if s[1] - 1 + late <= wm]:
                ss.remove(s)
                closed.append((r.key, s))
        hits = [s for s in ss if s[0] <= r.ts + gap and r.ts <= s[1]]
        lo = min([r.ts] + [s[0] for s in hits])
        hi = max([r.ts + gap] + [s[1] for s in hits])
        if wm is not None and hi - 1 + late <= wm:
            rejected.append(r.arrival_seq)
        else:
            for s in hits:
                ss.remove(s)
            vals = [v for s in hits for v in s[2]] + [(r.arrival_seq, r.value)]
            ss.append((lo, hi, vals))
        max_ts = r.ts if max_ts is None else max(max_ts, r.ts)
    for k, ss in live.items():
        closed += [(k, s) for s in ss]
    final = set()
    for k, (lo, hi, vals) in closed:
        vals = sorted(vals)
        final.add((k, lo, hi, "-".join(str(v) for _, v in vals if v is not None)))
    return final, set(rejected)


def test_matches_single_pass_model(spark):
    folder = sf_dir("sf0.01")
    got = {(r.key, r.session_start, r.session_end, r.joined)
           for r in sessions.late_session_concat(spark, folder).collect()}
    got_rej = {r.arrival_seq for r in sessions.late_rejected_rows(spark, folder).collect()}
    pdf = read_table(spark, folder, "session_events").toPandas()
    want, want_rej = _model(pdf)
    assert got_rej == want_rej
    assert got == want


def test_every_final_session_was_fired(spark):
    folder = sf_dir("sf0.01")
    final = {(r.key, r.session_start, r.session_end, r.joined)
             for r in sessions.late_session_concat(spark, folder).collect()}
    fired = {(r.key, r.session_start, r.session_end, r.joined)
             for r in sessions.late_session_revisions(spark, folder).collect()}
    assert final <= fired
