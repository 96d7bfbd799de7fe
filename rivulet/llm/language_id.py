"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. The
probability of a word is the sum over all ways to cut it into pieces, which a
forward pass computes; the best-known cut alone would depend on how the
vocabulary was made. The probabilities are trained by expectation-maximisation:
a backward pass adds how often each piece is expected in the labelled words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import documents, saved

WORD = re.compile(r"[^\W\d_]+")
START = "▁"  # begins the first piece of a word
FACTOR = np.uint64(0x9E3779B97F4A7C15)  # of the rolling hash of strings
UNKNOWN = 1e-7  # probability of a character outside the vocabulary
MOST_WORDS = 150_000  # words whose scores a task remembers


def vocabulary(model_path: str) -> list[str]:
    """The distinct lower-case pieces of letters of a SentencePiece vocabulary."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if p.lstrip(START).isalpha() or p == START})


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words, one row each, filled up with zeros."""
    return np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.uint64)


class PieceModel:
    """Scores words under every language at once."""

    def __init__(self, pieces: list[str], chances: np.ndarray):
        self.ids = {p: i for i, p in enumerate(pieces)}
        self.longest = max(map(len, pieces))
        self.by_size = {size: self._sorted(size) for size in range(1, self.longest + 1)}
        self.chances = np.vstack([chances, np.full(chances.shape[1], UNKNOWN), np.zeros(chances.shape[1])])
        self.scores: dict[str, int] = {}
        self.table = np.empty((0, chances.shape[1]))

    def _sorted(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all pieces of a length in order, and the pieces' numbers."""
        some = [p for p in self.ids if len(p) == size]
        if not some:
            return np.zeros(1, np.uint64), np.array([len(self.ids) + 1])
        hashed = np.zeros(len(some), dtype=np.uint64)
        for column in _codes(some).T:
            hashed = hashed * FACTOR + column
        order = np.argsort(hashed)
        return hashed[order], np.array([self.ids[some[i]] for i in order])

    def lattice(self, words: list[str]) -> np.ndarray:
        """Piece numbers by word, end and length; the last row of ``chances`` means none."""
        unknown, none = len(self.ids), len(self.ids) + 1
        chars = _codes([START + w for w in words])
        n, width = chars.shape
        cells = np.full((n, width + 1, self.longest + 1), none, dtype=np.int32)
        hashed = np.zeros((n, width), dtype=np.uint64)
        for size in range(1, min(width, self.longest) + 1):
            # The hash of each string of this size, from that of one character less.
            hashed = hashed[:, :width - size + 1] * FACTOR + chars[:, size - 1:]
            keys, pieces = self.by_size[size]
            at = np.minimum(np.searchsorted(keys, hashed), len(keys) - 1)
            cells[:, size:, size] = np.where(keys[at] == hashed, pieces[at], none)
        single = cells[:, 1:, 1]
        single[(single == none) & (chars > 0)] = unknown
        return cells

    def forward(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scaled sums over all segmentations up to each position, and the log scales."""
        n, width, _ = cells.shape
        sums = np.zeros((n, width, self.chances.shape[1]))
        logs = np.zeros((n, width))
        sums[:, 0] = 1
        for end in range(1, width):
            logs[:, end] = logs[:, end - 1]
            for size in range(1, min(end, self.longest) + 1):
                scale = np.exp(logs[:, end - size] - logs[:, end])[:, None]
                sums[:, end] += sums[:, end - size] * scale * self.chances[cells[:, end, size]]
            top = sums[:, end].max(axis=1)
            top[top == 0] = 1  # beyond the end of a shorter word
            sums[:, end] /= top[:, None]
            logs[:, end] += np.log(top)
        return sums, logs

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        scores = np.empty((len(words), self.chances.shape[1]))
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        at = 0
        while at < len(order):
            # Words of similar length share an array of bounded size.
            most = max(1, 40_000 // (len(words[order[at]]) + 8))
            some = [i for i in order[at:at + most] if len(words[i]) <= 2 * len(words[order[at]]) + 4]
            sums, logs = self.forward(self.lattice([words[i] for i in some]))
            ends = np.array([len(words[i]) + 1 for i in some])
            rows = np.arange(len(some))
            scores[some] = np.log(sums[rows, ends] + 1e-300) + logs[rows, ends][:, None]
            at += len(some)
        return scores

    def text_scores(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        """Log probability of each list of words; scores of words are remembered."""
        new = set().union(*texts).difference(self.scores)
        if len(self.scores) + len(new) > MOST_WORDS:
            self.scores, self.table = {}, self.table[:0]
            new = set().union(*texts)
        if new:
            self._remember(sorted(new))
        for words in texts:
            rows = np.fromiter(map(self.scores.__getitem__, words), np.int64, len(words))
            yield self.table[rows].sum(axis=0)

    def _remember(self, new: list[str]) -> None:
        used, size = len(self.scores), len(self.scores) + len(new)
        if size > len(self.table):
            self.table = np.vstack([self.table[:used], np.empty((max(size, 2 * used) - used, self.chances.shape[1]))])
        self.table[used:size] = self.word_scores(new)
        self.scores.update(zip(new, range(used, size)))

    def expected(self, words: list[str], counts: np.ndarray, language: int) -> np.ndarray:
        """Expected uses of each piece in counted words of one language."""
        cells = self.lattice(words)
        chance = self.chances[:, language]
        width = cells.shape[1]
        before, after = np.zeros(cells.shape[:2]), np.zeros(cells.shape[:2])
        before[:, 0] = 1
        for end in range(1, width):
            for size in range(1, min(end, self.longest) + 1):
                before[:, end] += before[:, end - size] * chance[cells[:, end, size]]
        ends = np.array([len(w) + 1 for w in words])
        after[np.arange(len(words)), ends] = counts / before[np.arange(len(words)), ends]
        total = np.zeros(len(chance))
        for end in range(width - 1, 0, -1):
            for size in range(1, min(end, self.longest) + 1):
                use = after[:, end] * chance[cells[:, end, size]]
                after[:, end - size] += use
                np.add.at(total, cells[:, end, size], use * before[:, end - size])
        return total[:len(self.ids)]


def different_texts(labelled: DataFrame, sample: int, seed: int) -> tuple[list[str], DataFrame]:
    """The languages in order, and ``sample`` different texts of each or all it has.

    The texts with the smallest hashes are taken. Copies count once, so a text that
    is repeated often neither crowds out the others nor brings all its copies.
    """
    key = F.xxhash64("text", F.lit(seed))
    order = Window.partitionBy("lang").orderBy("key")
    keys = labelled.select("lang", key.alias("key")).distinct()
    # A language may hold most of the texts, so parts of its keys are ranked first.
    part = Window.partitionBy("lang", F.pmod("key", F.lit(16))).orderBy("key")
    ends = {r.lang: r.end for r in keys.withColumn("place", F.row_number().over(part)).where(F.col("place") <= sample)
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample)
            .groupBy("lang").agg(F.max("key").alias("end")).collect()}
    chosen = F.lit(False)
    for language, end in ends.items():
        chosen |= (F.col("lang") == language) & (key <= end)
    return sorted(ends), labelled.where(chosen).select("lang", "text").distinct()


def train(labelled: DataFrame, pieces: list[str], rounds: int = 2,
          sample: int = 400, seed: int = 5) -> tuple[list[str], np.ndarray]:
    """Piece probabilities of each language from rows of ``text, lang``.

    ``sample`` different texts of each language are used, chosen by the hash of the
    text; a language with fewer gives all. Rows with a null text or language are
    ignored. Returns the languages in order and one column of probabilities each.
    """
    labelled = labelled.where("lang is not null and text is not null")
    languages, texts = different_texts(labelled, sample, seed)
    if not languages:
        return [], np.empty((len(pieces), 0))
    counts = saved(texts
                   .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{1,30})"), F.lit(1))).alias("word"))
                   .groupBy("lang", "word").agg(F.count("*").alias("n")))
    chances = np.full((len(pieces), len(languages)), 1 / len(pieces))
    for _ in range(rounds + 1):
        known = counts.sparkSession.sparkContext.broadcast(chances)

        def expect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            model = PieceModel(pieces, known.value)
            total = np.zeros((len(languages), len(pieces)))
            for frame in frames:
                for language, part in frame.groupby("lang"):
                    for at in range(0, len(part), 2000):
                        some = part.iloc[at:at + 2000]
                        i = languages.index(language)
                        total[i] += model.expected(some.word.tolist(), some.n.to_numpy(float), i)
            lang, piece = np.nonzero(total)
            yield pd.DataFrame({"lang": lang, "piece": piece, "n": total[lang, piece]})

        uses = np.zeros_like(chances)
        for row in counts.mapInPandas(expect, "lang long, piece long, n double") \
                .groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect():
            uses[row.piece, row.lang] = row.n
        # What a language has not shown is filled in from all languages together.
        common = (uses.sum(axis=1) + 0.01) / (uses.sum() + 0.01 * len(pieces))
        chances = (uses + 50 * common[:, None]) / (uses.sum(axis=0) + 50)
    return languages, chances


def _portions(texts: pd.Series, chars: int = 2_000_000) -> Iterator[list[str | None]]:
    """Consecutive texts of about so many characters together."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text or "")
        if size >= chars:
            yield some
            some, size = [], 0
    if some:
        yield some


def predict(text: Column, languages: list[str], pieces: list[str], chances: np.ndarray) -> Column:
    """Most likely language of a text and its share of the probability, as ``lang, score``."""

    @F.pandas_udf("struct<lang: string, score: double>")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = PieceModel(pieces, chances)
        for texts in batches:
            rows = []
            for some in _portions(texts):
                words = [WORD.findall((t or "").lower()) for t in some]
                for found, scores in zip(words, model.text_scores(words)):
                    if not found:
                        rows.append(("und", 0.0))
                        continue
                    best = int(scores.argmax())
                    rows.append((languages[best], float(1 / np.exp(scores - scores[best]).sum())))
            yield pd.DataFrame(rows, columns=["lang", "score"])

    return language(text)


def identify_languages(docs: DataFrame, labelled: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents, learning from labelled ones.

    ``docs`` needs ``text``; ``labelled`` needs ``text`` and ``lang``. A text that
    is null or has no letter is ``und`` with score 0, as is every text when there
    are no labels. Equal texts get equal results; ties go to the first language in
    alphabetical order.
    """
    pieces = vocabulary(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    languages, chances = train(labelled, pieces)
    if not languages:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    found = docs.withColumn("_found", predict(F.col("text"), languages, pieces, chances))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Languages of the ``documents`` table; a quarter of it is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = documents(spark, base)
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), docs.where(~held_out)) \
        .select("doc_id", "held_out", "lang_pred", "score")
