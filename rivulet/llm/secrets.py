"""Secret scan: credential patterns plus strings of high local entropy.

Three patterns find assignments (``token = ...``), access keys and long hex
strings. A second search finds secrets without a telling context: over every long
unbroken string a window slides character by character and its Shannon entropy is
kept up to date from the counts of the character that enters and the one that
leaves. Hex digits and the base-64 alphabet have their own window and threshold.
Known harmless strings are let through, but not what stands beside them in a path,
an assignment or a compound name.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import documents, span_text

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")  # the same places as all runs of 16 characters or more
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Character class: its members, the window width and the bits per character that
# random strings of the class reach and words, numbers and paths do not.
CLASSES = ((re.compile(r"[0-9A-Fa-f]{20,}"), 20, 3.0), (CANDIDATE, 20, 3.8))
PART, WORD = re.compile(r"[^/=]+"), re.compile(r"[^/=_-]+")
# Strings, or parts and words of them, that look random but are no secrets: UUIDs,
# placeholders and the key that the AWS manuals show.
ALLOWED = (r"[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}", r"[^/=_-]*(?i:example|placeholder|changeme)[^/=_-]*",
           r"(?:[A-Za-z_]*=)?wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY")


def dense_windows(text: str, width: int, threshold: float) -> Iterator[tuple[int, int]]:
    """Merged ranges of all windows whose characters have at least ``threshold`` bits.

    The sum of ``count * log2(count)`` changes by two terms per step, so the cost
    does not depend on the width.
    """
    term = [0.0] + [n * math.log2(n) for n in range(1, width + 2)]
    counts: dict[str, int] = {}
    total, digits, letters, start, end = 0.0, 0, 0, -1, -1
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += term[n + 1] - term[n]
        digits += char.isdigit()
        letters += char.isalpha()
        if i >= width:
            old = text[i - width]
            n = counts[old]
            counts[old] = n - 1
            total += term[n - 1] - term[n]
            digits -= old.isdigit()
            letters -= old.isalpha()
        if i >= width - 1 and digits and letters and math.log2(width) - total / width >= threshold:
            if i - width + 1 > end:
                if end > 0:
                    yield start, end
                start = i - width + 1
            end = i + 1
    if end > 0:
        yield start, end


def not_allowed(text: str, allowed: re.Pattern) -> Iterator[tuple[int, str]]:
    """What is left of an unbroken string without its harmless parts, with the places.

    Parts stand between "/" and "="; where a whole part is not harmless, single words
    between "_" and "-" may be.
    """
    if allowed.fullmatch(text):
        return
    start = 0
    for part in PART.finditer(text):
        pieces = [part] if allowed.fullmatch(part[0]) else WORD.finditer(text, *part.span())
        for piece in pieces:
            if allowed.fullmatch(piece[0]):
                yield start, text[start:piece.start()]
                start = piece.end()
    yield start, text[start:]


def find_secrets(text: str | None, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """All spans of a text as ``(kind, start, end)``, by start and then by kind."""
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    starts = sorted(start for _, start, _ in found)
    reach = list(accumulate((end for _, _, end in sorted(found, key=lambda s: s[1])), max))
    for candidate in CANDIDATE.finditer(text):
        dense: list[tuple[int, int]] = []
        for start, rest in not_allowed(candidate[0], allowed):
            for members, width, threshold in CLASSES:
                for part in members.finditer(rest):
                    at = candidate.start() + start + part.start()
                    dense += [(at + a, at + b) for a, b in dense_windows(part[0], width, threshold)]
        last = -1
        for a, b in sorted(dense, key=lambda x: (x[0], -x[1])):
            before = bisect_right(starts, a)
            if b > last and not (before and reach[before - 1] >= b):
                found.append(("entropy", a, b))
            last = max(last, b)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column, allowed: Iterable[str] = ALLOWED) -> Column:
    """Secrets of a text as an array of ``kind, start, end`` in code points."""
    pattern = re.compile("|".join(f"(?:{a})" for a in allowed) or r"(?!)", re.DOTALL)

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t, pattern)])

    return scan(text)


def mask_secrets(text: Column, mark: str = "[SECRET]", allowed: Iterable[str] = ALLOWED) -> Column:
    """The text with every secret replaced by a mark; overlapping secrets share one."""
    pattern = re.compile("|".join(f"(?:{a})" for a in allowed) or r"(?!)", re.DOTALL)

    def masked(value: str | None) -> str | None:
        parts, done = [], 0
        for _, start, end in find_secrets(value, pattern):
            if start >= done:
                parts += [value[done:start], mark]
            done = max(done, end)
        return value if not parts else "".join(parts) + value[done:]

    return F.pandas_udf(lambda texts: texts.map(masked), "string")(text)


def scan_secrets(docs: DataFrame, allowed: Iterable[str] = ALLOWED) -> DataFrame:
    """Find the secrets of every document.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per input row with the
    counts of the three patterns, a digest of their spans, and all spans including
    the ``entropy`` ones, which are reported only where no pattern covers them. A
    null or empty text has no spans, and an empty table gives an empty result. Rows
    are independent of each other.
    """
    spans = docs.select("doc_id", secret_spans(F.col("text"), allowed).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return spans.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(span_text(F.filter("found", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        span_text(F.col("found")).alias("spans"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of the ``documents`` table."""
    return scan_secrets(documents(spark, base))
