"""Find benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of 13 words, and a document word is hit when
it lies inside an occurrence of a window. A window can only occur where all its
shingles (runs of 5 words) do, so it is enough to look it up by its rarest one:
that is the necessary prefix of the window when shingles are ordered by rarity.
Places where the rarest shingle stands are joined with the windows, dropped where
the window would reach over either end of the document, and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import NON_WORD, documents, gram_hash, hash_set, saved, words
from rivulet.sources.tables import read_table


def benchmark_windows(benchmark: DataFrame, window: int, shingle: int) -> DataFrame:
    """One row per item, window and shingle: ``item_id, window, words, at, length, gram``."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             words(F.col("text"), NON_WORD).alias("w")).where(F.size("w") > 0)
    size = F.least(F.size("w"), F.lit(window))
    runs = (items.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("w") - size), lambda i: F.slice("w", i + 1, size))).alias("words"))
        .distinct().withColumn("length", F.least(F.size("words"), F.lit(shingle))))
    grams = runs.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))).alias("at"))
    by_length = F.lit(None).cast("long")
    for n in range(1, shingle + 1):
        by_length = F.when(F.col("length") == n, gram_hash(F.col("words"), F.col("at"), n)).otherwise(by_length)
    return grams.withColumn("gram", by_length)


def contaminated_words(docs: DataFrame, benchmark: DataFrame, window: int = 13, shingle: int = 5) -> DataFrame:
    """Count the words of each document that repeat benchmark passages.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``. Items shorter than a window are one window; items without words are
    ignored. Returns ``doc_id, n_words, n_hit, item_ids`` for every row of
    ``docs``; ``item_ids`` are strings in order. Null texts have no words. Repeated
    rows and items are each counted in full.
    """
    grams = saved(benchmark_windows(benchmark, window, shingle))
    listed = hash_set(grams.select("gram").distinct())
    lengths = sorted(r.length for r in grams.select("length").distinct().collect())

    # One pass over the texts keeps the places of benchmark shingles and the words around them.
    def places(n: int):
        """Places of shingles of ``n`` words that some benchmark item has."""
        w = F.col("w")
        starts = F.when(F.size(w) >= n, F.sequence(F.lit(0), F.size(w) - n)).otherwise(F.array().cast("array<int>"))
        kept = F.filter(starts, lambda i: F.exists(F.array(gram_hash(w, i, n)), listed))
        return F.transform(kept, lambda i: F.struct(
            i.alias("place"), gram_hash(w, i, n).alias("gram"),
            F.slice(w, F.greatest(i - (window - n), F.lit(0)) + 1, F.lit(2 * window - n)).alias("around")))

    none = F.array().cast("array<struct<place: int, gram: bigint, around: array<string>>>")
    rows = saved(docs.select("doc_id", words(F.col("text"), NON_WORD).alias("w"))
                 .select("doc_id", F.size("w").alias("n_words"), F.concat(none, *map(places, lengths)).alias("places"))) \
        .withColumn("row", F.monotonically_increasing_id())
    found = rows.where(F.size("places") > 0).select("row", "n_words", F.explode("places").alias("p")) \
        .select("row", "n_words", "p.*")

    seen = found.groupBy("gram").agg(F.count("*").alias("n"))
    rarest = (grams.join(seen, "gram", "left").groupBy("item_id", "words")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram", "at", "length")).alias("r"))
              .where("r.n > 0").select("item_id", "words", "r.gram", "r.at", "r.length"))
    start = F.col("place") - F.col("at")
    before = F.least(F.col("place"), window - F.col("length"))
    hits = (found.join(rarest, "gram")
            .where((start >= 0) & (start + F.size("words") <= F.col("n_words")))
            .where(F.slice("around", before - F.col("at") + 1, F.size("words")) == F.col("words"))
            .select("row", "item_id", start.alias("start"), (start + F.size("words")).alias("end")))

    # Covered words: each range adds what reaches beyond all ranges before it.
    covered = F.aggregate(F.array_sort("ranges"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                          lambda a, r: F.struct(
                              (a["n"] + F.greatest(r["end"] - F.greatest(a["end"], r["start"]), F.lit(0))).alias("n"),
                              F.greatest(a["end"], r["end"]).alias("end")))["n"]
    by_row = (hits.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("ranges"),
                                      F.sort_array(F.collect_set("item_id")).alias("item_ids"))
              .select("row", covered.alias("n_hit"), "item_ids"))
    return rows.drop("places").join(by_row, "row", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def is_contaminated():
    """At least one word in twenty lies inside a benchmark passage."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in the ``documents`` table."""
    return contaminated_words(documents(spark, base), read_table(spark, base, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
