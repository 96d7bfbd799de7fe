"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Every document is the set of its distinct word shingles. Its signature has one
32-bit minimum per hash function; two documents whose sets have a Jaccard
similarity ``s`` agree in each position with probability ``s``. The 32 positions
are cut into 8 chunks of 4. By the pigeonhole principle two signatures that
differ in at most 15 positions have a chunk with at most one difference, so
indexing each chunk once for every position left out finds all such pairs. At a
similarity of 0.75 about 2 pairs in 100,000 agree in no chunk.

Candidates must also lie within a Hamming distance on a second signature of 512
one-bit minima, and are then confirmed on the full shingle sets. Copies with equal sets are
merged first. A bucket of similar documents is first joined with its smallest
member only, which connects groups of near copies with as many pairs as members.
What buckets with several components still leave to compare is narrowed by the
shingles: of those that two components share, the rarest of each document must
occur in the other one as well, so an edited copy meets the few documents with the
same edits and not its whole group. Documents first meet the most typical holders of
these shingles, whichever ids they have: in a group of edited copies that is the text
closest to the original, which links with most of them. Only documents that are still
in different components are then compared in full. No link between components is lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import ASCII_SPACE, documents, gram_hash, possibly_listed, saved, words
from rivulet.llm.components import connected_components

CHUNKS, CHUNK_SIZE = 8, 4
POSITIONS = CHUNKS * CHUNK_SIZE
SKETCH_BITS = 512
CENTRES = 4


def shingles(text: Column, size: int = 5) -> Column:
    """Distinct hashes of all runs of ``size`` words; shorter texts are one shingle."""
    w = words(text, ASCII_SPACE)
    # The one-element array binds the words to a name, so that they are split once.
    return F.transform(F.array(w), lambda w: F.when(
        F.size(w) >= size,
        F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(w) - size),
                                     lambda i: gram_hash(w, i, size))))
        .when(F.size(w) > 0, F.array(F.xxhash64(w)))
        .otherwise(F.array().cast("array<bigint>")))[0]


def _signature(sets: pd.Series) -> pd.DataFrame:
    """Two order-free sums that identify the set, and the MinHash values."""
    rng = np.random.default_rng(20)
    factors = rng.integers(1, 2**63, POSITIONS, dtype=np.uint64) | np.uint64(1)
    shifts = rng.integers(0, 2**63, POSITIONS, dtype=np.uint64)
    rows = []
    for values in sets:
        h = np.asarray(values, dtype=np.int64).view(np.uint64)
        if not len(h):
            rows.append((0, 0, None))
            continue
        least = np.array([((h * f + s) >> np.uint64(32)).min() for f, s in zip(factors, shifts)])
        mixed = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        rows.append((int(h.sum().view(np.int64)),
                     int((mixed ^ (mixed >> np.uint64(32))).sum().view(np.int64)),
                     least.astype(np.uint32).view(np.int32)))
    return pd.DataFrame(rows, columns=["sum1", "sum2", "signature"])


def _bucket_keys(signature: Column) -> Column:
    """One key for each chunk and position left out of it."""
    return F.array(*[
        F.xxhash64(F.lit(c * CHUNK_SIZE + out),
                   *[signature[c * CHUNK_SIZE + k] for k in range(CHUNK_SIZE) if k != out])
        for c in range(CHUNKS) for out in range(CHUNK_SIZE)])


def _sketch(sets: pd.Series) -> pd.Series:
    """The lowest bit of 512 independent minima of each set, packed into 8 integers."""
    rng = np.random.default_rng(21)
    factors = rng.integers(1, 2**63, SKETCH_BITS, dtype=np.uint64) | np.uint64(1)

    def pack(values) -> np.ndarray:
        h = np.asarray(values, dtype=np.int64).view(np.uint64)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        bits = np.array([((h * f) >> np.uint64(24)).min() & np.uint64(1) for f in factors], dtype=np.uint8)
        return np.packbits(bits).view(np.int64)

    return sets.map(pack)


def _near(similarity: float) -> Column:
    """Whether sizes and sketches of rows ``x`` and ``y`` allow the similarity.

    A bit differs with probability ``(1 - similarity) / 2``; the limit lies five
    standard deviations above what is expected at the wanted similarity.
    """
    rate = (1 - similarity) / 2
    limit = SKETCH_BITS * rate + 5 * (SKETCH_BITS * rate * (1 - rate)) ** 0.5
    distance = sum((F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i]))
                    for i in range(SKETCH_BITS // 64)), F.lit(0))
    return (F.least("x.n", "y.n") >= F.greatest("x.n", "y.n") * similarity) & (distance <= limit)


def _by_rarity(docs: DataFrame, percent: int) -> DataFrame:
    """The shingles by which documents of different components can find each other.

    ``docs`` has ``node, component, shingles``. Shingles are ordered by rarity. From
    the first one that two documents share, both must have enough shingles ``left``
    for the intersection that the similarity asks for. ``common`` tells how many
    documents hold a shingle of the document on average.
    """
    grams = docs.select("node", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("gram"))
    shared = (grams.groupBy("gram").agg(F.count("*").alias("holders"), F.min("component").alias("low"),
                                        F.max("component").alias("high"))
              .where("low < high").select("gram", "holders"))
    return (grams.join(shared, "gram").groupBy("node", "component", "n")
            .agg(F.sort_array(F.collect_list(F.struct("holders", "gram"))).alias("grams"), F.sum("holders").alias("held"))
            .select("node", "component", "n", (F.col("held") / F.col("n")).alias("common"), F.size("grams").alias("size"),
                    F.posexplode("grams").alias("at", "g"))
            .select("node", "component", "n", "common", F.col("g.gram").alias("gram"),
                    (F.col("size") - F.col("at")).alias("left"))
            .where(100 * F.col("left") >= percent * F.col("n")))


def _meeting(some: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different components that share a shingle and can be similar enough."""
    enough = F.least("x.left", "y.left") * (100 + percent) >= percent * (F.col("x.n") + F.col("y.n"))
    return (some.alias("x").join(others.alias("y"), F.expr("x.gram = y.gram and x.component <> y.component") & enough)
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())


def _with_centres(ranked: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents with the most typical holders of their shingles, a few for each shingle."""
    centres = (ranked.groupBy("gram", F.pmod(F.xxhash64("node"), F.lit(CENTRES)))
               .agg(F.max(F.struct("common", "node", "component", "n", "left")).alias("top")).select("gram", "top.*"))
    return _meeting(ranked, centres, percent)


def _across(ranked: DataFrame, percent: int) -> DataFrame:
    """All pairs from different components that can be similar enough.

    One side leaves out the component of the most typical holder of each shingle, so
    the members of a large component are not compared with each other.
    """
    mixed = (ranked.groupBy("gram").agg(F.max(F.struct("common", "component"))["component"].alias("main"),
                                        F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("gram", "main"))
    return _meeting(ranked.join(mixed, "gram").where("component <> main"), ranked, percent)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(one, "a").join(two, "b")
            .where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common))
            .select("a", "b"))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``(node, component)`` after more links ``(a, b)``."""
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def near_duplicates(docs: DataFrame, percent: int = 75, shingle_size: int = 5) -> DataFrame:
    """Group documents that are linked by similar shingle sets.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, n_shingles, component_id, kept`` for every row: the component is the
    smallest ``doc_id`` reachable over links, and the document of that id is kept.

    Texts that are null or have no words have no shingles and link with nothing.
    Rows that share a ``doc_id`` count as one document. Rows without a ``doc_id``
    get the component of equal texts, or null, and are not kept. An empty table
    gives an empty result.
    """
    signature = F.pandas_udf(_signature, "struct<sum1: bigint, sum2: bigint, signature: array<int>>")
    sketch = F.pandas_udf(_sketch, "array<bigint>")
    rows = saved(docs.select("doc_id", shingles(F.col("text"), shingle_size).alias("shingles"))
                 .select("doc_id", F.size("shingles").alias("n"), signature("shingles").alias("s"))
                 .select("doc_id", "n", "s.*"))
    nodes = saved(rows.where("n > 0 and doc_id is not null").groupBy("n", "sum1", "sum2")
                  .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature")))
    keyed = nodes.select("node", F.explode(_bucket_keys(F.col("signature"))).alias("key"))
    firsts = keyed.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("members")) \
        .where("members > 1").select("key", "first")
    buckets = saved(keyed.join(firsts, "key").select("key", "node", "first"))

    # Full sets are needed only of documents that share a bucket with another.
    listed = buckets.select("node").distinct()
    sets = saved(possibly_listed(docs.select(F.col("doc_id").alias("node"), "text"), listed, "node")
                 .select("node", shingles(F.col("text"), shingle_size).alias("shingles"))
                 .join(listed, "node", "left_semi")
                 .select("node", "shingles", F.size("shingles").alias("n"), sketch("shingles").alias("sketch")))

    sketches = sets.select("node", "n", "sketch")
    to_first = (buckets.where("node <> first").select("node", "first").distinct()
                .join(sketches.alias("x"), "node")
                .join(sketches.withColumnRenamed("node", "first").alias("y"), "first")
                .where(_near(percent / 100)).select(F.col("node").alias("a"), F.col("first").alias("b")))
    links = saved(_confirmed(to_first, sets, percent))
    groups = connected_components(links)

    placed = (buckets.select("key", "node").join(groups, "node", "left")
              .select("key", "node", F.coalesce("component", "node").alias("component")))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("key")
    open_ = saved(placed.join(mixed, "key").select("node", "component").distinct())
    ranked = saved(_by_rarity(open_.join(sets, "node"), percent))
    groups = _joined(groups, saved(_confirmed(_with_centres(ranked, percent), sets, percent)))
    ranked = saved(ranked.drop("component").join(groups, "node", "left")
                   .withColumn("component", F.coalesce("component", "node")))
    groups = _joined(groups, saved(_confirmed(_across(ranked, percent), sets, percent)))

    found = (nodes.select("n", "sum1", "sum2", "node").join(groups, "node", "left")
             .select("n", "sum1", "sum2", F.coalesce("component", "node").alias("component")))
    component = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component"))
    return (rows.join(found, ["n", "sum1", "sum2"], "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")))


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(documents(spark, base))
