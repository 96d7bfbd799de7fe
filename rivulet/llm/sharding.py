"""Shards of equal bytes by a k-d tree over document metadata.

The tree starts with all documents and splits each node at the weighted median of
its widest dimension until every leaf is one shard. Medians are found from sums of
bytes per histogram bin, refined bin by bin, so no node is ever sorted or
gathered. Equal texts have equal coordinates and fall on the same side of a cut,
unless the cut has to go through them to keep the shards equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import documents, saved

BIN_BITS = 12
# A cut key is a dimension's bin, then 24 bits of the text's hash, then 12 bits of
# the row's hash, so that even a group of equal texts can be divided.
KEY_BITS = 4 * BIN_BITS
TOLERANCE = 0.002
SLOT_BLOCK = 10_000


def _scaled(value: Column, low: float, high: float) -> Column:
    """A value as one of 4096 bins between the least and the largest value."""
    width = (high - low) or 1.0
    return F.least(F.floor((value - low) / width * (1 << BIN_BITS)), F.lit((1 << BIN_BITS) - 1)).cast("long")


def _cuts(rows: DataFrame, nodes: dict[int, tuple[int, float]]) -> dict[int, int]:
    """For each node the key below which its left part ends.

    ``nodes`` maps a node to the column number of its dimension and the bytes that
    belong on the left. ``rows`` holds ``node, key, size``.
    """
    cuts, open_ = {}, {node: (0, target) for node, (_, target) in nodes.items()}
    for shift in range(KEY_BITS - BIN_BITS, -1, -BIN_BITS):
        if not open_:
            break
        # Only rows of the bin that the median fell into are counted again.
        inside = F.lit(False)
        for node, (prefix, _) in open_.items():
            inside |= (F.col("node") == node) & (F.shiftright("key", shift + BIN_BITS) == prefix)
        bins = (rows.where(inside).groupBy("node", F.shiftright("key", shift).alias("bin"))
                .agg(F.sum("size").alias("size")).collect())
        by_node: dict[int, list[tuple[int, int]]] = {node: [] for node in open_}
        for node, bin_, size in sorted(map(tuple, bins)):
            by_node[node].append((bin_, size))
        for node, (prefix, target) in list(open_.items()):
            below, own = 0, by_node[node]
            for bin_, size in own:
                if below + size >= target or bin_ == own[-1][0]:
                    allowed = TOLERANCE * nodes[node][1]
                    if below + size - target <= min(allowed, target - below) or shift == 0:
                        cuts[node] = (bin_ + 1) << shift
                        del open_[node]
                    elif target - below <= allowed:
                        cuts[node] = bin_ << shift
                        del open_[node]
                    else:
                        open_[node] = (bin_, target - below)
                    break
                below += size
    return cuts


def kd_shards(docs: DataFrame, dimensions: dict[str, Column], size: Column, shards: int) -> DataFrame:
    """Divide rows into ``shards`` parts of nearly equal ``size``.

    ``docs`` needs ``doc_id`` and ``text``; ``dimensions`` are numbers that
    describe a text (null counts as 0). Returns ``doc_id, size, text_crc32, shard,
    slot``; slots number the rows of a shard from 0 without gaps. Null texts count
    as empty ones. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select(
        "doc_id", size.cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("h"), F.xxhash64("doc_id", F.lit(1)).alias("r"),
        *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(f"d{i}") for i, c in enumerate(dimensions.values())]))
    names = [f"d{i}" for i in range(len(dimensions))]
    ends = rows.agg(F.sum("size").alias("size"), *[f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max)]).first()
    if ends.size is None:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    tie = F.shiftleft(F.shiftrightunsigned("h", 40), BIN_BITS) + F.shiftrightunsigned("r", 64 - BIN_BITS)
    keys = [F.shiftleft(_scaled(F.col(n), ends[f"min_{n}"], ends[f"max_{n}"]), KEY_BITS - BIN_BITS) + tie for n in names]
    rows = rows.select("doc_id", "size", "text_crc32", F.array(*keys).alias("keys"))

    leaves = {0: (0, shards)}  # node: its first shard and how many it holds
    node = F.col("node")
    rows = rows.withColumn("node", F.lit(0))
    while any(n > 1 for _, n in leaves.values()):
        spread = rows.groupBy("node").agg(F.sum("size").alias("size"), F.array(*[
            F.max(F.shiftright(F.col("keys")[i], KEY_BITS - BIN_BITS))
            - F.min(F.shiftright(F.col("keys")[i], KEY_BITS - BIN_BITS)) for i in range(len(names))]).alias("width"))
        split = {s.node: (max(range(len(names)), key=lambda i: s.width[i]),
                          s.size * (leaves[s.node][1] // 2) / leaves[s.node][1])
                 for s in spread.collect() if leaves[s.node][1] > 1}
        key = F.lit(None).cast("long")
        for n, (dimension, _) in split.items():
            key = F.when(node == n, F.col("keys")[dimension]).otherwise(key)
        cuts = _cuts(rows.select("node", "size", key.alias("key")).where("key is not null"), split)
        below: dict[int, tuple[int, int]] = {}
        following = node
        for n, (low, count) in leaves.items():
            if count == 1 or n not in cuts:
                below[2 * n + 1] = (low, 1)
                following = F.when(node == n, F.lit(2 * n + 1)).otherwise(following)
                continue
            below[2 * n + 1], below[2 * n + 2] = (low, count // 2), (low + count // 2, count - count // 2)
            right = F.col("keys")[split[n][0]] >= cuts[n]
            following = F.when(node == n, F.when(right, 2 * n + 2).otherwise(2 * n + 1)).otherwise(following)
        # Each level is written, as its conditions would else be nested in the next.
        rows, leaves = saved(rows.withColumn("node", following)), below
    shard = F.lit(0)
    for n, (low, _) in leaves.items():
        shard = F.when(node == n, F.lit(low)).otherwise(shard)
    return _with_slots(rows.select("doc_id", "size", "text_crc32", shard.alias("shard")))


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0: within blocks, then by the blocks before."""
    blocks = max(1, rows.count() // SLOT_BLOCK)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)))
    before = (rows.groupBy("shard", "block").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")))
    local = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")) - 1
    return (rows.withColumn("local", local).join(before, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("local")).alias("slot")))


def document_shards(spark: SparkSession, base: str, shards: int = 8) -> DataFrame:
    """The ``documents`` table in shards of equal bytes.

    The tree's dimensions are the length of a text and its share of characters
    outside ASCII, which tells languages apart.
    """
    octets, chars = F.coalesce(F.octet_length("text"), F.lit(0)), F.coalesce(F.char_length("text"), F.lit(0))
    dimensions = {"length": F.log2(octets + 1), "non_ascii": (octets - chars) / F.greatest(octets, F.lit(1))}
    return kd_shards(documents(spark, base), dimensions, octets + 1, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))
