"""Block-wise operators against straightforward pandas models on random inputs."""

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.operators.ordered import keyed_prefix, keyed_range_frame, keyed_rows_frame
from rivulet.operators.windows import Agg, gap_sessions, sliding_aggregate

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 60), st.integers(-5, 9)),
                min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None)


def _frame(spark, rows):
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "id long, k string, t long, v long"), pd.DataFrame(
        data, columns=["id", "k", "t", "v"])


def _group(pdf):
    return pdf.assign(g=pdf["k"].fillna("\0null")).sort_values(["g", "t", "id"])


@SETTINGS
@given(rows=ROWS, width=st.integers(1, 25))
def test_running_sum_and_max(spark, rows, width):
    df, pdf = _frame(spark, rows)
    out = keyed_prefix(df, ["k"], [F.col("t"), F.col("id")], F.floor(F.col("t") / width),
                       [Agg("s", F.col("v"), "sum"), Agg("m", F.col("v"), "max")],
                       exclusive=[Agg("p", F.col("t"), "max")]).toPandas().set_index("id")
    model = _group(pdf)
    model["s"] = model.groupby("g")["v"].cumsum()
    model["m"] = model.groupby("g")["v"].cummax()
    model["p"] = model.groupby("g")["t"].shift(1)
    model = model.set_index("id")
    assert (out.loc[model.index, "s"] == model["s"]).all()
    assert (out.loc[model.index, "m"] == model["m"]).all()
    assert out.loc[model.index, "p"].fillna(-1).tolist() == model["p"].fillna(-1).tolist()


@SETTINGS
@given(rows=ROWS, width=st.integers(1, 25), back=st.integers(0, 4), per_block=st.integers(4, 9))
def test_rows_frame(spark, rows, width, back, per_block):
    df, pdf = _frame(spark, rows)
    out = keyed_rows_frame(df, ["k"], [F.col("t"), F.col("id")], F.floor(F.col("t") / width), back,
                           [Agg("s", F.col("v"), "sum")], rows_per_block=per_block).toPandas().set_index("id")
    model = _group(pdf)
    model["s"] = model.groupby("g")["v"].transform(lambda x: x.rolling(back + 1, min_periods=1).sum())
    model = model.set_index("id")
    assert (out.loc[model.index, "s"] == model["s"]).all()


@SETTINGS
@given(rows=ROWS, lower=st.integers(0, 15), extra=st.integers(0, 10))
def test_range_frame(spark, rows, lower, extra):
    df, pdf = _frame(spark, rows)
    out = keyed_range_frame(df, ["k"], "t", lower, [Agg("s", F.col("v"), "sum")],
                            bucket=max(lower, 1) + extra).toPandas().set_index("id")
    model = _group(pdf).set_index("id")
    want = {i: pdf[(model.loc[i, "g"] == _group(pdf).set_index("id")["g"].reindex(pdf["id"]).values)
                   & (pdf["t"] >= model.loc[i, "t"] - lower) & (pdf["t"] <= model.loc[i, "t"])]["v"].sum()
            for i in model.index}
    assert all(out.loc[i, "s"] == want[i] for i in model.index)


@SETTINGS
@given(rows=ROWS, gap=st.integers(1, 12))
def test_gap_sessions(spark, rows, gap):
    df, pdf = _frame(spark, rows)
    out = gap_sessions(df, ["k"], "t", gap, [Agg("n", F.lit(1).cast("long"), "sum")]).toPandas()
    got = sorted((r.k if r.k is not None else "\0null", r.session_start, r.session_end, r.n)
                 for r in out.itertuples())
    want = []
    for g, part in _group(pdf).groupby("g"):
        ts = sorted(part["t"])
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                want.append((g, start, prev + gap, n))
                start, n = t, 0
            n += 1
            prev = t
        want.append((g, start, prev + gap, n))
    assert got == sorted(want)


@SETTINGS
@given(rows=ROWS, size=st.integers(1, 12), slide=st.integers(1, 12))
def test_sliding_windows(spark, rows, size, slide):
    df, pdf = _frame(spark, rows)
    out = sliding_aggregate(df, ["k"], "t", size, slide, [Agg("s", F.col("v"), "sum")]).toPandas()
    got = sorted((r.k if r.k is not None else "\0null", r.win_start, r.s) for r in out.itertuples())
    want = {}
    for r in _group(pdf).itertuples():
        start = r.t - r.t % slide
        while start > r.t - size:
            want[(r.g, start)] = want.get((r.g, start), 0) + r.v
            start -= slide
    assert got == sorted((g, s, v) for (g, s), v in want.items())
