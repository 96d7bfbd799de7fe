"""Exact subword token counts, also for texts too large to encode in one piece.

Long texts are encoded in overlapping chunks with token offsets. Two neighbouring
chunks are spliced where both have a token boundary between two characters that
no piece of the vocabulary holds side by side. Merging can never cross such a
place, so the tokens on either side do not depend on the rest of the text. Where
an overlap has no such place it is widened until it has one or the text ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import documents

SPACE = "▁"  # what the vocabulary writes for a space


class ChunkedCounter:
    """Counts the tokens of a text with a SentencePiece model of the BPE kind."""

    def __init__(self, model: bytes, chunk_chars: int = 1 << 15, overlap_chars: int = 256):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk_chars, overlap_chars
        ids = range(self.encoder.get_piece_size())
        pieces = [self.encoder.id_to_piece(i) for i in ids]
        self.joined = {p[i:i + 2] for p in pieces for i in range(len(p) - 1)}
        # Byte pieces such as <0x0A> stand for one byte of the text.
        self.sizes = np.array([1 if self.encoder.is_byte(i) else len(p.encode()) for i, p in zip(ids, pieces)])

    def count(self, texts: list[str]) -> list[int]:
        short = [t for t in texts if len(t) <= self.chunk]
        counts = iter([len(x) for x in self.encoder.encode(short, num_threads=1)] if short else [])
        return [next(counts) if len(t) <= self.chunk else self.count_long(t) for t in texts]

    def boundaries(self, text: str) -> np.ndarray:
        """Byte offsets of the token ends of a chunk, without the space put before it."""
        return np.cumsum(self.sizes[self.encoder.encode(text)]) - len(SPACE.encode())

    def count_long(self, text: str) -> int:
        text = text.replace(" ", SPACE)
        total, done = 0, -1  # done: byte offset in the chunk up to which tokens are counted
        start, stop, overlap = 0, self.chunk + self.overlap, self.overlap
        ends = self.boundaries(text[:stop])
        while stop < len(text):
            following = stop - overlap
            following_stop = min(following + self.chunk + overlap, len(text))
            following_ends = self.boundaries(text[following:following_stop])
            splice = self.splice(text, (start, ends), (following, following_ends), stop)
            if splice is None:
                stop, overlap = min(stop + overlap, len(text)), 2 * overlap
                ends = self.boundaries(text[start:stop])
                continue
            total += int(((ends > done) & (ends <= splice[0])).sum())
            start, stop, overlap, ends, done = following, following_stop, self.overlap, following_ends, splice[1]
        return total + int((ends > done).sum())

    def splice(self, text: str, one: tuple[int, np.ndarray], two: tuple[int, np.ndarray],
               stop: int) -> tuple[int, int] | None:
        """The first stable token boundary of both chunks, as its byte offset in each."""
        first, second = set(one[1].tolist()), set(two[1].tolist())
        gap = len(text[one[0]:two[0]].encode())
        offset = 0
        for at in range(two[0] + 1, stop):
            offset += len(text[at - 1].encode())
            if text[at - 1:at + 1] not in self.joined and gap + offset in first and offset in second:
                return gap + offset, offset
        return None


@lru_cache(maxsize=2)
def _counter(model: bytes) -> ChunkedCounter:
    return ChunkedCounter(model)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Count the tokens of every text as the model's library does.

    ``docs`` needs ``doc_id`` and ``text``; ``model_path`` is a SentencePiece BPE
    model that the driver reads and sends to the tasks. Returns ``doc_id, n_bytes,
    n_tokens, over_limit`` for every row. Null and empty texts have no tokens.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model.value)
        for texts in batches:
            yield pd.Series(counter.count(texts.fillna("").tolist()), dtype="int64")

    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        tokens("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table with the 32,000-piece vocabulary."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(documents(spark, base), path)
