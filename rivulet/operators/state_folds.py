"""Per-key state machines that no combination of built-in expressions captures.

They run over *segments*: stretches of one key's rows between points where the state is
certain whatever came before. A hot key is spread over as many tasks as it has segments,
and within a segment only the state passes from one Arrow batch to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import ship_library


def certain_write_segments(rows: DataFrame, order_cols: list[str], ttl: int) -> DataFrame:
    """Add ``segment``: it grows at rows which store their value whatever the state was.

    ``rows`` has key, value and clock. The state of the last ``ttl`` holds one of the values
    of that time, and older state has expired. So the smallest value of a stretch of ``ttl``
    is stored in any case if it is smaller than all of the stretch before, and the rows after
    it depend on nothing before it. Stretches are summed up first, one row for each. Where
    clocks step back across the ends of a stretch, it has no such row.
    """
    place = F.struct(*order_cols)
    rows = rows.withColumn("_b", F.floor(F.col("clock") / ttl))
    stretches = rows.groupBy("key", "_b").agg(F.min(F.struct("value", place.alias("place"))).alias("_least"),
                                              F.min(place).alias("_first"), F.max(place).alias("_last"))
    w = Window.partitionBy("key")
    near = w.orderBy("_b").rangeBetween(-1, -1)
    before = w.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    after = w.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    cut = F.col("_least.place")
    certain = (F.coalesce(F.col("_least.value") < F.min("_least.value").over(near), F.lit(True))
               & F.coalesce(cut > F.max("_last").over(before), F.lit(True))
               & F.coalesce(cut < F.min("_first").over(after), F.lit(True)))
    cuts = (stretches.withColumn("_cut", F.when(certain, cut))
                     .select("key", "_b", "_cut", F.count("_cut").over(before).alias("_cuts_before")))
    segment = F.col("_cuts_before") + F.when(place >= F.col("_cut"), 1).otherwise(0)
    return rows.join(cuts, ["key", "_b"]).withColumn("segment", segment).drop("_b", "_cut", "_cuts_before")


def expiring_minimum(rows: DataFrame, order_cols: list[str], ttl: int) -> DataFrame:
    """Add ``running_min``: each key's running minimum, which expires ``ttl`` after its last write.

    Only the first value after an expiry and each new strict minimum write the state. A hot
    key runs in many tasks unless its minimum keeps coming back within ``ttl``; such a
    stretch is read by one task, which holds one Arrow batch of it.
    """
    ship_library(rows.sparkSession)
    parts = certain_write_segments(rows, order_cols, ttl)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, least, written = None, 0, 0
        for pdf in batches:
            out = []
            for key, segment, value, clock in zip(pdf["key"].tolist(), pdf["segment"].tolist(),
                                                  pdf["value"].tolist(), pdf["clock"].tolist()):
                if (key, segment) != current or clock - written >= ttl or value < least:
                    current, least, written = (key, segment), value, clock
                out.append(least)
            yield pdf.drop(columns="segment").assign(running_min=pd.Series(out, index=pdf.index, dtype="int32"))

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema if f.name != "segment"]
    return (parts.repartition("key", "segment").sortWithinPartitions("key", "segment", *order_cols)
                 .mapInPandas(run, ", ".join([*columns, "running_min int"])))
