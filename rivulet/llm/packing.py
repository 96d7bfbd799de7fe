"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents are tokenised and cut to the sequence length; the pieces are dealt into
groups of bounded size and each group is packed by best-fit decreasing. A
dual-feasible function gives a lower bound on the sequences that a group needs. A
group that meets its bound is certified and stays as it is. The others release the
sequences that are not full; these are dealt into new groups, exchanging documents
between the old ones, and packed again where that saves sequences.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import documents, saved, stored

GROUP_PIECES = 4096
# How byte-level BPE vocabularies split a text before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
LAYOUT = "slot long, bin long, offset long, gap boolean, free int"


def byte_bpe(model: dict) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer file as an encoding of the faster library.

    Tokens are written there with one printable character for each byte: itself
    where the byte is printable, else the next character from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> tiktoken.Encoding:
    return byte_bpe(json.loads(vocabulary))


def cut(length: int, most: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document: all full but perhaps the first."""
    first = length % most or most
    return [(0, first)] + [(at, most) for at in range(first, length, most)]


def _offsets(lengths: Sequence[int]) -> pa.Array:
    """Where lists of these lengths begin and end when they follow each other."""
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())


def cut_tokens(encoder: tiktoken.Encoding, texts: pa.Array, most: int, end_id: int, with_ids: bool) -> pa.Array:
    """The pieces of each text, as lists of ``start, length, ids_crc32`` and perhaps ``ids``.

    Token ids stay in flat buffers; as Python numbers they would take about ten times
    the memory, which a reused worker keeps.
    """
    end = np.array([end_id], dtype="<u4").tobytes()  # ids are little-endian 32-bit numbers
    ids = [encoder.encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4").tobytes() + end
           for text in texts]
    cuts = [cut(len(own) // 4, most) for own in ids]
    starts, lengths = np.array([c for own in cuts for c in own], dtype=np.int64).reshape(-1, 2).T
    checks = [zlib.crc32(memoryview(own)[4 * a:4 * (a + n)]) for own, some in zip(ids, cuts) for a, n in some]
    found = {"start": pa.array(starts), "length": pa.array(lengths), "ids_crc32": pa.array(checks, pa.int64())}
    if with_ids:
        found["ids"] = pa.ListArray.from_arrays(_offsets(lengths), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
    return pa.ListArray.from_arrays(_offsets([len(own) for own in cuts]),
                                    pa.StructArray.from_arrays(list(found.values()), list(found)))


def token_pieces(docs: DataFrame, vocabulary_path: str, most: int, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and cut it into pieces.

    Returns ``doc_id, piece, start, length, ids_crc32``, and the token ids
    themselves as ``ids`` if they are asked for.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf(f"array<struct<start: long, length: long, ids_crc32: long{', ids: array<int>' * with_ids}>>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary.value)
        for texts in batches:
            yield cut_tokens(encoder, texts, most, end_id, with_ids)

    return (docs.select("doc_id", pieces("text").alias("pieces"))
            .select("doc_id", F.posexplode("pieces").alias("piece", "p")).select("doc_id", "piece", "p.*"))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each length, and the space left in each bin."""
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free: list[int] = []
    spaces = 0  # bit s is set while some bin has s tokens left
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            b = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, b = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = b, capacity - space
        free[b] = space - size
        by_space[free[b]].append(b)
        spaces |= 1 << free[b]
    return bins, offsets, np.array(free, dtype=np.int64)


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound by the dual-feasible functions that round lengths above
    ``capacity - t`` up to a whole bin and lengths below ``t`` down to nothing."""
    count = np.bincount(lengths, minlength=capacity + 1)
    counts, sums = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    large = counts[capacity] - counts[capacity - t]
    middle = sums[capacity - t] - np.where(t > 0, sums[np.maximum(t - 1, 0)], 0)
    return int((large + -(-middle // capacity)).max())


def _pack(frame: pd.DataFrame, capacity: int, bin_base: int) -> pd.DataFrame:
    lengths = frame.length.to_numpy()
    bins, offsets, free = best_fit_decreasing(lengths, capacity)
    return pd.DataFrame({"slot": frame.slot, "bin": bins + bin_base, "offset": offsets,
                         "gap": len(free) > least_bins(lengths, capacity), "free": free[bins]})


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign pieces to sequences: adds ``sequence_id`` and ``offset``.

    ``pieces`` needs a ``length`` from 1 to ``capacity``. Every row keeps its other
    columns. An empty table gives an empty result.
    """
    pieces = stored(pieces.withColumn("slot", F.monotonically_increasing_id()))
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def first(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return _pack(frame, capacity, int(key[0]) << 32)

    packed = saved(pieces.select("slot", "length", F.pmod(F.xxhash64("slot"), F.lit(groups)).alias("g"))
                   .groupBy("g").applyInPandas(first, LAYOUT))

    released = F.col("gap") & (F.col("free") > 0)
    loose = packed.where(released).join(pieces.select("slot", "length"), "slot")
    exchanges = max(1, round(packed.where(released).count() / GROUP_PIECES))

    def again(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        new = _pack(frame, capacity, (groups + int(key[0])) << 32)
        better = new.bin.nunique() < frame.bin.nunique()
        return new if better else frame[["slot", "bin", "offset", "gap", "free"]]

    repacked = (loose.withColumn("g", F.pmod(F.xxhash64("bin"), F.lit(exchanges)))
                .groupBy("g").applyInPandas(again, LAYOUT))
    placed = packed.where(~released).union(repacked).select("slot", F.col("bin").alias("sequence_id"), "offset")
    return pieces.join(placed, "slot").drop("slot")


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Tokenise and pack documents into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per piece: ``doc_id,
    piece, start, length, ids_crc32, sequence_id, offset``, and with ``with_ids`` the
    token ids of the piece as ``ids``. A null or empty text is one piece that holds
    only the end id. Repeated rows are packed once each. An empty table gives an
    empty result.
    """
    return pack(token_pieces(docs, vocabulary_path, capacity, with_ids=with_ids), capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids)


def document_sequences(spark: SparkSession, base: str, vocabulary_path: str | None = None) -> DataFrame:
    """The ``documents`` table packed into 2048-token sequences."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(documents(spark, base), path)
