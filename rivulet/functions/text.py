"""Column functions for delimited text: splitting, key-value pairs and word tokens.

All of them are built from Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_PATTERN = r"^-?[0-9]+\z"


def split_keep_inner(text: Column, sep: str = ",") -> Column:
    """Split at every ``sep``; trailing empty pieces are dropped, inner ones kept.

    This is the usual split of JVM strings: ``"a,,b,,"`` gives ``[a, "", b]`` and a
    string of separators (or an empty string) gives no pieces. Null stays null.
    """
    sep_re = "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep
    trimmed = F.regexp_replace(text, rf"({sep_re})+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, sep_re, -1))


def parse_int32(text: Column) -> Column:
    """Base-10 32-bit integer with an optional leading ``-``; anything else is null."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def keyed_pairs(lines: DataFrame, line_col: str = "line",
                keep: tuple[str, ...] = ("line_id", "arrival_time")) -> DataFrame:
    """Explode ``key-value,key-value`` lines into one row per well-formed pair.

    Pieces are numbered ``pos = 1, 2, ...`` across the whole line (failed pieces
    keep their numbers). A piece splits at its first ``-``; it is kept when the
    key is non-empty and the value is a 32-bit integer. Keys are kept exactly.
    """
    pieces = lines.where(F.col(line_col).isNotNull()).select(
        *keep, F.posexplode(F.split(F.col(line_col), ",", -1)).alias("_p", "_piece"))
    dash = F.instr(F.col("_piece"), "-")
    key = F.when(dash > 0, F.expr("substring(_piece, 1, instr(_piece, '-') - 1)"))
    raw_value = F.when(dash > 0, F.expr("substring(_piece, instr(_piece, '-') + 1)"))
    parsed = pieces.select(*keep, (F.col("_p") + 1).cast("int").alias("pos"),
                           key.alias("key"), parse_int32(raw_value).alias("value"))
    return parsed.where((F.col("key") != "") & F.col("value").isNotNull())


def word_tokens(text: Column) -> Column:
    """Array of words: maximal runs of ASCII letters, digits and underscore."""
    return F.filter(F.split(text, "[^A-Za-z0-9_]+", -1), lambda w: w != "")
