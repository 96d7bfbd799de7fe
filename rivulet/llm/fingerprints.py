"""I-Match fingerprints: hashes of the telling terms of a text.

Terms that stand in very many documents say little and terms that stand in very
few are often typing errors, so only those inside a band of document frequency
count. Each of 105 random subsets of this lexicon gives one hash of the text's
sorted terms in it. Two texts share a hash when they differ in no term of the
subset, so the share of equal hashes tells how alike they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import NON_WORD, documents, hash_set, words

# A term belongs to a subset where so many bits of its hash, from a first one on, are 0.
# Dense subsets tell small edits and short texts, sparse ones large edits of long texts:
# a text of any length has subsets with only a few of its terms.
FIRST_BITS, BITS = [52 * i // 14 for i in range(15)], (1, 2, 4, 6, 8, 10, 12)
LEAST_SHARE, MOST_SHARE = 0.001, 0.1


def band_terms(docs: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> DataFrame:
    """Hashes of the terms that stand in a share of documents between two bounds.

    At most ``terms per document / least`` terms can reach the lower bound, however
    many documents there are.
    """
    n = docs.count()
    terms = docs.select(F.explode(F.array_distinct(words(F.col("text"), NON_WORD))).alias("term"))
    return (terms.groupBy(F.xxhash64("term").alias("term")).agg(F.count("*").alias("n"))
            .where(F.col("n").between(max(2.0, least * n), max(2.0, most * n))).select("term"))


def nested_hashes(terms: Column, first: int, bits: tuple[int, ...]) -> Column:
    """Hashes of the subsets that start at one bit; each lies within the one before."""
    some = F.filter(terms, lambda h: F.shiftright(h, first).bitwiseAND(F.lit((1 << bits[0]) - 1)) == 0)

    def hashed(subset: Column) -> Column:
        own = F.array(F.when(F.size(subset) > 0, F.xxhash64(subset)))
        return F.concat(own, nested_hashes(subset, first, bits[1:])) if bits[1:] else own

    # The one-element array binds the subset to a name, so that it is computed once.
    return F.transform(F.array(some), hashed)[0]


def hashes(text: Column, in_band) -> Column:
    """One hash for each lexicon subset; null where the text has none of its terms."""
    terms = F.sort_array(F.filter(F.array_distinct(
        F.transform(words(text, NON_WORD), lambda w: F.xxhash64(w))), in_band))
    return F.transform(F.array(terms), lambda t: F.concat(*[nested_hashes(t, first, BITS) for first in FIRST_BITS]))[0]


def fingerprint(text: Column, parts: Column) -> Column:
    """The hashes as text; a text without any term of the lexicon is its own hash."""
    return F.when(F.exists(parts, lambda p: p.isNotNull()),
                  F.array_join(F.transform(parts, lambda p: F.lower(F.hex(p))), ",", "-")) \
        .otherwise(F.concat(F.lit("text:"), F.lower(F.hex(F.xxhash64(text)))))


def likeness(one: Column, other: Column, parts: Column, other_parts: Column) -> Column:
    """Share of equal hashes among the subsets that either text has terms of."""
    same = F.size(F.filter(F.zip_with(parts, other_parts, lambda a, b: a == b), lambda x: x))
    either = F.size(F.filter(F.zip_with(parts, other_parts, lambda a, b: F.coalesce(a, b)), lambda x: x.isNotNull()))
    return F.when(one == other, 1.0).when(either == 0, 0.0).otherwise(same / either)


def with_next(docs: DataFrame, columns: list[str], blocks: int) -> DataFrame:
    """Add as ``next`` the values of the row with the next smaller ``doc_id``.

    The last row is followed by the first. Ids are cut into blocks at ids of the
    table; the row at a cut is copied to the block above, whose last row it
    follows, so each block can be ordered on its own. Rows without an id come last.
    """
    steps = [i / blocks for i in range(1, blocks)]
    ends = docs.agg(F.max("doc_id").alias("top"), F.percentile_approx("doc_id", steps, 10 * max(blocks, 1000)).alias("cuts")).first()
    cuts = sorted(set(ends.cuts or []))
    table = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")
    halves = [1 << k for k in reversed(range(len(cuts).bit_length()))] or [1]
    # Binary search for the number of cuts below an id.
    block = F.aggregate(F.array(*map(F.lit, halves)), F.lit(0), lambda at, step: F.when(
        (at + step <= len(cuts)) & (F.get(table, at + step - 1) < F.col("doc_id")), at + step).otherwise(at))
    copies = docs.withColumn("block", block).withColumn("copies", F.array_compact(F.array(
        F.struct("block", F.lit(0).alias("copy")),
        F.when(F.get(table, F.col("block")) == F.col("doc_id"), F.struct((F.col("block") + 1).alias("block"), F.lit(1).alias("copy"))),
        F.when(F.col("doc_id").eqNullSafe(F.lit(ends.top)), F.struct(F.lit(0).alias("block"), F.lit(2).alias("copy"))))))
    order = Window.partitionBy("at.block").orderBy(F.col("at.copy") == 2, F.col("doc_id").desc_nulls_last())
    return (copies.select(*docs.columns, F.explode("copies").alias("at"))
            .withColumn("next", F.lead(F.struct(*columns)).over(order)).where("at.copy = 0").drop("at"))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, a half-edited version of it, and compare with the next one.

    The edited text has its last half replaced by the beginning of the next
    document in descending ``doc_id``. ``docs`` needs ``doc_id`` and ``text``; null
    texts count as empty. Equal texts have equal fingerprints. An empty table gives
    an empty result.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    in_band = hash_set(band_terms(docs), bits=1 << 22)
    blocks = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = with_next(docs.withColumn("parts", hashes(F.col("text"), in_band)), ["text", "parts"], blocks)
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half),
                      F.substring("next.text", F.lit(1), half))
    rows = rows.withColumn("edited", edited).withColumn("edited_parts", hashes(F.col("edited"), in_band))
    prints = {name: fingerprint(F.col(text), F.col(parts)) for name, text, parts in (
        ("fingerprint", "text", "parts"), ("edited_fingerprint", "edited", "edited_parts"), ("next_fingerprint", "next.text", "next.parts"))}
    return rows.withColumns(prints).select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint"), F.col("parts"), F.col("edited_parts")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint"), F.col("parts"), F.col("next.parts")).alias("near_next"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of the ``documents`` table."""
    return compare_edited(documents(spark, base))
