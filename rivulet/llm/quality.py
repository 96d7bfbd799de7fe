"""Score text quality with a factorisation machine.

A text is a sparse vector: its hashed words, bucketed statistics of its structure
(share of capitals, of symbols, of repeated words, ...) and bucketed metadata. The
machine gives every feature a weight and a short vector; the product of two vectors
is the weight of that pair. All pairs together cost no more than one pass over the
features, as the sum over pairs is half of the squared sum less the sum of squares.
"""

from __future__ import annotations

import operator
import string
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import documents, prepare
from rivulet.sources.tables import read_table

WORD_SLOTS = 1 << 16
BUCKETS = np.array([0, 0.002, 0.01, 0.03, 0.06, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9, 1])
SYMBOLS = "".join(c for c in string.punctuation if c not in ".,;:'\"()-?")
MOST_WORDS = 200_000  # words whose slots a task remembers
STATISTICS = 10


def structure(text: str, words: list[str], counts: Counter) -> list[float]:
    """Ten statistics of a text with words, all but a few between 0 and 1."""
    n = len(words)
    return [
        sum(map(str.isupper, words)) / n,
        sum(map(str.isalpha, words)) / n,
        sum(map(str.isdigit, words)) / n,
        len(counts) / n,
        max(counts.values()) / n,
        sum(map(operator.eq, words, words[1:])) / n,  # a word right after itself
        sum(map(text.count, SYMBOLS)) / len(text),
        text.count("\n") / n,
        len(text) / n / 20,
        np.log10(n) / 6,
    ]


class Features:
    """Feature numbers and values of texts with metadata."""

    def __init__(self, metadata: int):
        self.size = WORD_SLOTS + (STATISTICS + metadata) * (len(BUCKETS) + 2)
        self.slots: dict[str, int] = {}

    def of(self, text: str | None, metadata: Sequence[float | None]) -> tuple[np.ndarray, np.ndarray]:
        words = (text or "").split()
        counts = Counter(words)
        if len(self.slots) > MOST_WORDS:
            self.slots = {}
        for word in [w for w in counts if w not in self.slots]:
            self.slots[word] = zlib.crc32(word.encode("utf-8", "replace")) % WORD_SLOTS
        slots = np.fromiter(map(self.slots.__getitem__, counts), np.int64, len(counts))
        values = np.log1p(np.fromiter(counts.values(), float, len(counts)))
        values /= max(np.sqrt((values**2).sum()), 1)
        stats = structure(text, words, counts) if words else [None] * STATISTICS
        stats = np.array([*stats, *metadata], dtype=float)
        # The last bucket of each statistic is for missing values.
        buckets = np.where(np.isnan(stats), len(BUCKETS) + 1, np.searchsorted(BUCKETS, stats))
        known = WORD_SLOTS + np.arange(len(stats)) * (len(BUCKETS) + 2) + buckets
        return np.concatenate([slots, known]), np.concatenate([values, np.full(len(known), 0.5)])


class FactorisationMachine:
    """Log odds from single features and from all pairs of them."""

    def __init__(self, size: int, rank: int = 8, seed: int = 11):
        rng = np.random.default_rng(seed)
        # The first column holds the weights of single features.
        self.table = np.hstack([np.zeros((size, 1)), rng.normal(0, 0.02, (size, rank))])
        self.bias = 0.0

    def odds(self, slots: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of texts whose features follow each other, and their summed rows."""
        rows = self.table[slots] * values[:, None]
        sums = np.add.reduceat(rows, starts)
        squares = np.add.reduceat((rows[:, 1:]**2).sum(axis=1), starts)
        return self.bias + sums[:, 0] + ((sums[:, 1:]**2).sum(axis=1) - squares) / 2, sums

    def fit(self, slots: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, weights: np.ndarray,
            epochs: int = 8, batch: int = 128, rate: float = 0.02, decay: float = 1e-4, seed: int = 12) -> None:
        """Minimise the weighted log loss by Adam over batches in random order."""
        rng = np.random.default_rng(seed)
        share = np.clip(np.average(labels, weights=weights), 0.001, 0.999)
        self.bias = float(np.log(share / (1 - share)))
        first, second, step = np.zeros_like(self.table), np.zeros_like(self.table), 0
        seen = np.zeros(len(self.table), dtype=bool)
        seen[np.concatenate(slots)] = True
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), batch):
                some = order[at:at + batch]
                lengths = np.array([len(slots[i]) for i in some])
                s, v = np.concatenate([slots[i] for i in some]), np.concatenate([values[i] for i in some])
                odds, sums = self.odds(s, v, np.cumsum(lengths) - lengths)
                error = weights[some] * (1 / (1 + np.exp(-odds)) - labels[some]) / len(some)
                slope = np.repeat(sums, lengths, axis=0) - self.table[s] * v[:, None]
                slope[:, 0] = 1
                slope *= (np.repeat(error, lengths) * v)[:, None]
                gradient = decay * self.table
                np.add.at(gradient, s, slope)
                step += 1
                first += 0.1 * (gradient - first)
                second += 0.001 * (gradient**2 - second)
                self.table -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        self.table[~seen] = 0  # words that no labelled text has say nothing


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int, seed: int = 3) -> tuple[DataFrame, dict[int, int]]:
    """Up to ``sample`` different texts for each label, and how many labelled texts there are.

    The texts with the smallest hashes are taken, so copies enter once. Only hashes
    are joined and ranked; texts are read again where their hash is small enough.
    """
    key = F.xxhash64("text", F.lit(seed))
    labels = labels.where("label in (0, 1) and doc_id is not null").select("doc_id", "label").distinct()
    keys = docs.select("doc_id", key.alias("key")).join(labels, "doc_id").groupBy("label", "key").count()
    part = Window.partitionBy("label", F.pmod("key", F.lit(16))).orderBy("key")
    order = Window.partitionBy("label").orderBy("key")
    ends = {r.label: r.end for r in keys.withColumn("place", F.row_number().over(part)).where(F.col("place") <= sample)
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample)
            .groupBy("label").agg(F.max("key").alias("end")).collect()}
    sizes = {r.label: r.n for r in keys.groupBy("label").agg(F.count("*").alias("n")).collect()}
    small = docs.where(key <= max(ends.values(), default=0)).join(labels, "doc_id")
    chosen = F.lit(False)
    for label, end in ends.items():
        chosen |= (F.col("label") == label) & (key <= end)
    return small.where(chosen).dropDuplicates(["label", "text"]), sizes


def train(docs: DataFrame, labels: DataFrame, metadata: Sequence[str], sample: int) -> FactorisationMachine | None:
    """Fit the machine on a sample of labelled texts; None without any labels."""
    texts, sizes = labelled_sample(docs.select("doc_id", "text", *_scaled(metadata)), labels, sample)
    if not sizes:
        return None

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        make = Features(len(metadata))
        for frame in frames:
            found = [make.of(t, m) for t, *m in frame[["text", *_numbered(metadata)]].itertuples(index=False)]
            yield pd.DataFrame({"label": frame.label, "slots": [s for s, _ in found], "weights": [v for _, v in found]})

    rows = (texts.select("label", "text", *_numbered(metadata))
            .mapInPandas(features, "label int, slots array<int>, weights array<float>").toPandas())
    y = rows.label.to_numpy(float)
    # Classes count as often as they occur among all labelled texts.
    share = rows.label.map(sizes).to_numpy(float) / rows.groupby("label").label.transform("size").to_numpy()
    machine = FactorisationMachine(Features(len(metadata)).size)
    machine.fit(list(rows.slots), list(rows.weights), y, share / share.mean())
    return machine


def _numbered(metadata: Sequence[str]) -> list[str]:
    return [f"_m{i}" for i in range(len(metadata))]


def _scaled(metadata: Sequence[str]) -> list[Column]:
    """Numbers of any size as values between 0 and 1, by their logarithm."""
    return [(F.log10(F.abs(F.col(c).cast("double")) + 1) / 12).alias(name) for c, name in zip(metadata, _numbered(metadata))]


def score_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame, metadata: Sequence[str] = (),
                  sample: int = 1000) -> DataFrame:
    """Add ``score``, the probability of label 1, to documents.

    ``docs`` needs ``text`` and the numeric columns named in ``metadata``, ``labelled``
    these and ``doc_id``; ``labels`` has ``doc_id`` and ``label`` (0 or 1; others are
    ignored). At most ``sample`` different texts of each label are learned from.

    Null and empty texts are scored by their metadata and the lack of words. A text
    with both labels counts for both. Without any labels every score is 0.5. An empty
    table gives an empty result. Equal rows get equal scores.
    """
    prepare(docs.sparkSession)
    machine = train(labelled, labels, metadata, sample)
    if machine is None:
        return docs.withColumn("score", F.lit(0.5))
    table = docs.sparkSession.sparkContext.broadcast(machine.table.astype(np.float32))
    bias, count = machine.bias, len(metadata)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        make, model = Features(count), FactorisationMachine(1)
        model.table, model.bias = table.value, bias
        for text, *columns in batches:
            odds = [model.odds(*make.of(t, m), np.zeros(1, np.int64))[0][0] for t, *m in zip(text, *columns)]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(odds, dtype=float), -50, 50))))

    return docs.withColumn("score", score("text", *_scaled(metadata)))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of the ``documents`` table; a quarter of it is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = documents(spark, base)
    labels = read_table(spark, base, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs.select("doc_id", "text", "n_chars", held_out.alias("held_out")),
                           docs.where(~held_out), labels.where(~held_out), ["n_chars"])
    return scored.select("doc_id", "held_out", "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
