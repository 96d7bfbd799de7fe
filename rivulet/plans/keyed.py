"""Per-key jobs over ``keyed_lines`` (line_id, arrival_time, ``k-v,k-v`` text).

Lines are exploded into pairs ``(line_id, pos, key, value)``; pair order is
``(line_id, pos)``. A few keys are hot, so every ordered job runs block-wise:
blocks are ranges of line ids (``BLOCK_LINES`` per block), scanned locally and
stitched with a small per-block carry (``rivulet.operators.ordered``). The carry
has one row per key and block a key occurs in, so blocks are wide (about a
million lines): a hot key still splits into many tasks while rare keys add
about one carry row each.
Processing time is the line's recorded ``arrival_time`` so replays agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import keyed_pairs, split_keep_inner
from rivulet.operators.grouped_fold import running_fold
from rivulet.operators.ordered import keyed_prefix, keyed_row_number, keyed_rows_frame
from rivulet.operators.state_folds import expiring_minimum
from rivulet.operators.windows import Agg, gap_sessions, sliding_aggregate, tumbling_aggregate
from rivulet.sources.tables import read_table

BLOCK_LINES = 1 << 20
TTL_MICROS = 10_000_000


def pair_order() -> list[Column]:
    """Arrival order of pairs: line id, then position in the line."""
    return [F.col("line_id"), F.col("pos")]


def _block(block_lines: int) -> Column:
    return F.floor(F.col("line_id") / F.lit(block_lines))


def pairs_of(lines: DataFrame) -> DataFrame:
    """Kept pairs with their line's arrival time in microseconds as ``clock``."""
    p = keyed_pairs(lines)
    return p.withColumn("clock", F.unix_micros("arrival_time")).drop("arrival_time")


def _pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pairs_of(read_table(spark, sf_dir, "keyed_lines"))


def keyed_pairs_exploded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One typed row per well-formed key-value pair of every line."""
    return _pairs(spark, sf_dir).select("line_id", "pos", "key", "value")


# -- running aggregates in arrival order --------------------------------------

def rolling_sum_of(pairs: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    r = keyed_prefix(pairs, ["key"], pair_order(), _block(block_lines),
                     [Agg("running_sum", F.col("value").cast("long"), "sum")])
    return r.select("line_id", "pos", "key", "running_sum")


def rolling_max_of(pairs: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    r = keyed_prefix(pairs, ["key"], pair_order(), _block(block_lines),
                     [Agg("running_max", F.col("value"), "max")])
    return r.select("line_id", "pos", "key", "running_max")


def rolling_max_by_of(pairs: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """The earlier-or-current pair holding the running maximum; earliest wins ties.

    Pairs compare as ``(value, -line_id, -pos)``, so a running ``max`` of that
    struct is associative and merges across blocks.
    """
    best = F.struct(F.col("value").alias("v"), (-F.col("line_id")).alias("nl"),
                    (-F.col("pos")).alias("np"))
    r = keyed_prefix(pairs, ["key"], pair_order(), _block(block_lines), [Agg("_best", best, "max")])
    return r.select("line_id", "pos", "key", (-F.col("_best.nl")).alias("max_line_id"),
                    (-F.col("_best.np")).cast("int").alias("max_pos"),
                    F.col("_best.v").alias("max_value"))


def keyed_rolling_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running sum of each key's values after every pair."""
    return rolling_sum_of(_pairs(spark, sf_dir))


def keyed_rolling_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running maximum of each key's values after every pair."""
    return rolling_max_of(_pairs(spark, sf_dir))


def keyed_rolling_max_by(spark: SparkSession, sf_dir: str) -> DataFrame:
    """After every pair, the key's earliest pair holding the running maximum."""
    return rolling_max_by_of(_pairs(spark, sf_dir))


def checksum_step(total: int, value: int) -> int:
    """A checksum that changes when a pair is lost, doubled or swapped with another."""
    return (31 * total + value) % 1_000_003


def running_fold_of(pairs: DataFrame, step: Callable[[int, int], int] = checksum_step) -> DataFrame:
    """Each key's values folded in arrival order by any step function, after every pair."""
    return running_fold(pairs.select("line_id", "pos", "key", "value"), "key", ["line_id", "pos"], "value", step) \
        .select("line_id", "pos", "key", "folded")


def keyed_running_fold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running checksum of each key's values, to compare two copies of a stream."""
    return running_fold_of(_pairs(spark, sf_dir))


# -- count windows -------------------------------------------------------------

def count_windows_of(pairs: DataFrame, size: int, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Tumbling count windows per key: window w holds pairs ``size*(w-1)+1 .. size*w``.

    Returns key, window_no and, per full window only, the aggregates of its values.
    """
    numbered = keyed_row_number(pairs, ["key"], pair_order(), _block(block_lines), "n")
    w = numbered.withColumn("window_no", F.floor((F.col("n") - 1) / size) + 1)
    g = w.groupBy("key", "window_no").agg(
        F.sum(F.col("value").cast("long")).alias("sum_v"), F.count(F.lit(1)).alias("cnt"),
        F.max("value").alias("max_v"), F.min("value").alias("min_v"))
    return g.where(F.col("cnt") == size)


def keyed_count_window_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum of every three consecutive values of a key; a short tail never fires."""
    w = count_windows_of(_pairs(spark, sf_dir), 3)
    return w.select("key", "window_no", F.col("sum_v").alias("total"))


def keyed_pair_window_avg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average of every two consecutive values of a key, as a double."""
    w = count_windows_of(_pairs(spark, sf_dir), 2)
    return w.select("key", "window_no", (F.col("sum_v") / F.col("cnt")).cast("double").alias("avg"))


def keyed_pair_window_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Max, min, sum, count and integer average of every two values of a key."""
    w = count_windows_of(_pairs(spark, sf_dir), 2)
    return w.select("key", "window_no", "max_v", "min_v", "sum_v", "cnt",
                    F.expr("sum_v div cnt").alias("avg_v"))


def sliding_count_sums_of(pairs: DataFrame, size: int = 10,
                          block_lines: int = BLOCK_LINES) -> DataFrame:
    """After every pair of a key, the sum of its last ``size`` values (slide 1)."""
    r = keyed_rows_frame(pairs, ["key"], pair_order(), _block(block_lines), size - 1,
                         [Agg("total", F.col("value").cast("long"), "sum")], number_col="n")
    return r.select("key", "n", "total")


def keyed_sliding_count_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """After every pair, the sum of the key's last ten values."""
    return sliding_count_sums_of(_pairs(spark, sf_dir))


# -- state with a time to live ---------------------------------------------------

def ttl_segments_of(pairs: DataFrame, ttl: int = TTL_MICROS,
                    block_lines: int = BLOCK_LINES) -> DataFrame:
    """Mark the pairs after which a key's state has certainly expired.

    Adds ``n`` (pair number per key), ``running`` (running sum of values),
    ``seg_n`` (number of the first pair of the current stretch without a pause
    of ``ttl`` or more) and ``seg_base`` (running sum before that pair).
    """
    first = keyed_prefix(
        pairs, ["key"], pair_order(), _block(block_lines),
        [Agg("n", F.lit(1).cast("long"), "sum"), Agg("running", F.col("value").cast("long"), "sum")],
        exclusive=[Agg("_prev_clock", F.col("clock"), "max")])
    starts = first.withColumn(
        "_starts", F.col("_prev_clock").isNull() | (F.col("clock") - F.col("_prev_clock") >= ttl))
    mark = F.when(F.col("_starts"), F.struct(F.col("n").alias("n"),
                                             (F.col("running") - F.col("value")).alias("base")))
    second = keyed_prefix(starts, ["key"], pair_order(), _block(block_lines), [Agg("_seg", mark, "max")])
    return second.select("*", F.col("_seg.n").alias("seg_n"),
                         F.col("_seg.base").alias("seg_base")).drop("_seg", "_starts", "_prev_clock")


def keyed_running_count_ttl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running count per key, restarting after a pause of 10 s or more (every pair writes)."""
    s = ttl_segments_of(_pairs(spark, sf_dir))
    return s.select("line_id", "pos", "key", (F.col("n") - F.col("seg_n") + 1).alias("count"))


def keyed_map_sum_ttl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running sum per key's map entry, restarting after 10 s without an update."""
    s = ttl_segments_of(_pairs(spark, sf_dir))
    return s.select("line_id", "pos", "key", (F.col("running") - F.col("seg_base")).alias("running_sum"))


def running_min_ttl_of(pairs: DataFrame, ttl: int = TTL_MICROS) -> DataFrame:
    """Running minimum whose state expires ``ttl`` after its last write."""
    rows = expiring_minimum(pairs.select("line_id", "pos", "key", "value", "clock"), ["line_id", "pos"], ttl)
    return rows.select("line_id", "pos", "key", "value", "running_min")


def keyed_running_min_ttl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running minimum per key whose state expires 10 s after its last write."""
    return running_min_ttl_of(_pairs(spark, sf_dir))


# -- processing-time windows on the recorded arrival clock --------------------------

def _window_out(df: DataFrame, size: int) -> DataFrame:
    return df.select("key", F.timestamp_micros("win_start").alias("win_start"),
                     F.timestamp_micros(F.col("win_start") + size).alias("win_end"), "total")


def keyed_proctime_tumble_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum per key in 2-second tumbling windows of the recorded arrival time."""
    w = tumbling_aggregate(_pairs(spark, sf_dir), ["key"], "clock", 2_000_000,
                           [Agg("total", F.col("value").cast("long"), "sum")])
    return _window_out(w, 2_000_000)


def keyed_proctime_slide_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum per key in 3-second windows sliding by 2 seconds of arrival time."""
    w = sliding_aggregate(_pairs(spark, sf_dir), ["key"], "clock", 3_000_000, 2_000_000,
                          [Agg("total", F.col("value").cast("long"), "sum")])
    return _window_out(w, 3_000_000)


def keyed_proctime_session_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum per key in arrival-time sessions closed by 2 seconds without pairs."""
    s = gap_sessions(_pairs(spark, sf_dir), ["key"], "clock", 2_000_000,
                     [Agg("total", F.col("value").cast("long"), "sum")])
    return s.select("key", F.timestamp_micros("session_start").alias("win_start"),
                    F.timestamp_micros("session_end").alias("win_end"), "total")


# -- lateral split -------------------------------------------------------------------

def line_tokens_of(lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Each line joined with its comma tokens (one row per token, with its length).

    With ``keep_empty`` a line without tokens is kept once with null token columns
    (a left lateral join).
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    t = lines.select("line_id", explode(split_keep_inner(F.col("line"))).alias("_p", "token"))
    return t.select("line_id", (F.col("_p") + 1).cast("int").alias("token_no"), "token",
                    F.length("token").cast("int").alias("token_length"))


def line_tokens_lateral(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each line joined with its comma tokens and their lengths."""
    return line_tokens_of(read_table(spark, sf_dir, "keyed_lines").where(F.col("line").isNotNull()))


def line_tokens_lateral_left(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like the lateral split, keeping token-less lines once with nulls."""
    return line_tokens_of(read_table(spark, sf_dir, "keyed_lines"), keep_empty=True)


# -- shard counts ---------------------------------------------------------------------

def shard_record_count_of(pairs: DataFrame, shards: int = 8,
                          block_lines: int = BLOCK_LINES) -> DataFrame:
    """Running count of pairs per worker shard, across all keys the shard handles.

    The shard is an explicit column (key hash modulo ``shards``), so counts do
    not depend on how Spark schedules tasks and survive restarts and rescaling.
    """
    sharded = pairs.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int"))
    r = keyed_prefix(sharded, ["shard"], pair_order(), _block(block_lines),
                     [Agg("shard_count", F.lit(1).cast("long"), "sum")])
    return r.select("line_id", "pos", "key", "shard", "shard_count")


def shard_record_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running count of pairs per worker shard across the keys it handles."""
    return shard_record_count_of(_pairs(spark, sf_dir))


def key_totals_of(pairs: DataFrame) -> DataFrame:
    """Final per-key pair count and value sum (the state of a running count job)."""
    return pairs.groupBy("key").agg(F.count(F.lit(1)).alias("n_pairs"),
                                    F.sum(F.col("value").cast("long")).alias("value_sum"))


def resumable_running_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch form of the restartable running count: its final per-key state."""
    return key_totals_of(_pairs(spark, sf_dir))


# Reference SQL (DuckDB). PAIRS_SQL is the shared parse of lines into pairs.
PAIRS_SQL = """
WITH pieces AS (
  SELECT line_id, epoch_us(arrival_time) AS clock, unnest(string_split(line, ',')) AS piece,
         unnest(generate_series(1, len(string_split(line, ',')))) AS pos
  FROM keyed_lines WHERE line IS NOT NULL),
split AS (
  SELECT line_id, clock, pos::INTEGER AS pos,
         CASE WHEN strpos(piece, '-') > 0 THEN substr(piece, 1, strpos(piece, '-') - 1) END AS key,
         CASE WHEN strpos(piece, '-') > 0 THEN substr(piece, strpos(piece, '-') + 1) END AS raw
  FROM pieces),
pairs AS (
  SELECT line_id, clock, pos, key, TRY_CAST(raw AS INTEGER) AS value FROM split
  WHERE key <> '' AND regexp_full_match(raw, '-?[0-9]+') AND TRY_CAST(raw AS INTEGER) IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY line_id, pos) AS n FROM pairs)
"""

KEYED_PAIRS_EXPLODED_SQL = PAIRS_SQL + "SELECT line_id, pos, key, value FROM pairs"
KEYED_ROLLING_SUM_SQL = PAIRS_SQL + """
SELECT line_id, pos, key, sum(value) OVER (PARTITION BY key ORDER BY line_id, pos
       ROWS UNBOUNDED PRECEDING)::BIGINT AS running_sum FROM pairs"""
KEYED_ROLLING_MAX_SQL = PAIRS_SQL + """
SELECT line_id, pos, key, max(value) OVER (PARTITION BY key ORDER BY line_id, pos
       ROWS UNBOUNDED PRECEDING) AS running_max FROM pairs"""
KEYED_ROLLING_MAX_BY_SQL = PAIRS_SQL + """,
best AS (SELECT line_id, pos, key, max({'v': value, 'nl': -line_id, 'np': -pos}) OVER (PARTITION BY key
         ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS b FROM pairs)
SELECT line_id, pos, key, -b.nl AS max_line_id, (-b.np)::INTEGER AS max_pos, b.v AS max_value FROM best"""
KEYED_COUNT_WINDOW_SUMS_SQL = PAIRS_SQL + """
SELECT key, ((n - 1) // 3 + 1)::BIGINT AS window_no, sum(value)::BIGINT AS total FROM numbered
GROUP BY key, (n - 1) // 3 HAVING count(*) = 3"""
KEYED_PAIR_WINDOW_AVG_SQL = PAIRS_SQL + """
SELECT key, ((n - 1) // 2 + 1)::BIGINT AS window_no, avg(value)::DOUBLE AS avg FROM numbered
GROUP BY key, (n - 1) // 2 HAVING count(*) = 2"""
KEYED_PAIR_WINDOW_STATS_SQL = PAIRS_SQL + """
SELECT key, ((n - 1) // 2 + 1)::BIGINT AS window_no, max(value) AS max_v, min(value) AS min_v,
       sum(value)::BIGINT AS sum_v, count(*)::BIGINT AS cnt, trunc(sum(value) / 2)::BIGINT AS avg_v
FROM numbered GROUP BY key, (n - 1) // 2 HAVING count(*) = 2"""
KEYED_SLIDING_COUNT_SUMS_SQL = PAIRS_SQL + """
SELECT key, n::BIGINT AS n, sum(value) OVER (PARTITION BY key ORDER BY n
       ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)::BIGINT AS total FROM numbered"""
_GAP_SEGMENTS_SQL = """,
flagged AS (SELECT *, CASE WHEN clock - lag(clock) OVER (PARTITION BY key ORDER BY n) < 10000000
                           THEN 0 ELSE 1 END AS st FROM numbered),
seg AS (SELECT *, sum(st) OVER (PARTITION BY key ORDER BY n ROWS UNBOUNDED PRECEDING) AS sid FROM flagged)
"""
KEYED_RUNNING_COUNT_TTL_SQL = PAIRS_SQL + _GAP_SEGMENTS_SQL + """
SELECT line_id, pos, key, row_number() OVER (PARTITION BY key, sid ORDER BY n)::BIGINT AS count FROM seg"""
KEYED_MAP_SUM_TTL_SQL = PAIRS_SQL + _GAP_SEGMENTS_SQL + """
SELECT line_id, pos, key, sum(value) OVER (PARTITION BY key, sid ORDER BY n
       ROWS UNBOUNDED PRECEDING)::BIGINT AS running_sum FROM seg"""
KEYED_RUNNING_MIN_TTL_SQL = "WITH RECURSIVE " + PAIRS_SQL.strip()[len("WITH "):] + """,
r(key, n, mn, lw) AS (
  SELECT key, n, value, clock FROM numbered WHERE n = 1
  UNION ALL
  SELECT p.key, p.n,
         CASE WHEN p.clock - r.lw >= 10000000 THEN p.value WHEN p.value < r.mn THEN p.value ELSE r.mn END,
         CASE WHEN p.clock - r.lw >= 10000000 THEN p.clock WHEN p.value < r.mn THEN p.clock ELSE r.lw END
  FROM r JOIN numbered p ON p.key = r.key AND p.n = r.n + 1)
SELECT p.line_id, p.pos, p.key, p.value, r.mn AS running_min FROM r JOIN numbered p USING (key, n)"""
KEYED_PROCTIME_TUMBLE_SUMS_SQL = PAIRS_SQL + """
SELECT key, make_timestamp(clock - clock % 2000000) AS win_start,
       make_timestamp(clock - clock % 2000000 + 2000000) AS win_end, sum(value)::BIGINT AS total
FROM pairs GROUP BY key, clock - clock % 2000000"""
KEYED_PROCTIME_SLIDE_SUMS_SQL = PAIRS_SQL + """,
w AS (SELECT key, value, clock, clock - clock % 2000000 - i * 2000000 AS ws FROM pairs, range(0, 2) r(i))
SELECT key, make_timestamp(ws) AS win_start, make_timestamp(ws + 3000000) AS win_end, sum(value)::BIGINT AS total
FROM w WHERE clock < ws + 3000000 GROUP BY key, ws"""
KEYED_PROCTIME_SESSION_SUMS_SQL = PAIRS_SQL + """,
f AS (SELECT *, CASE WHEN clock - lag(clock) OVER (PARTITION BY key ORDER BY n) <= 2000000 THEN 0 ELSE 1 END AS st
      FROM numbered),
s AS (SELECT *, sum(st) OVER (PARTITION BY key ORDER BY n ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT key, make_timestamp(min(clock)) AS win_start, make_timestamp(max(clock) + 2000000) AS win_end,
       sum(value)::BIGINT AS total FROM s GROUP BY key, sid"""
_TOKENS_SQL = """
WITH t AS (SELECT line_id, line, regexp_replace(line, ',+$', '') AS trimmed FROM keyed_lines),
a AS (SELECT line_id, line, CASE WHEN trimmed = '' THEN []::VARCHAR[] ELSE string_split(trimmed, ',') END AS toks
      FROM t)
"""
LINE_TOKENS_LATERAL_SQL = _TOKENS_SQL + """
SELECT line_id, unnest(generate_series(1, len(toks)))::INTEGER AS token_no, unnest(toks) AS token,
       length(unnest(toks))::INTEGER AS token_length
FROM a WHERE line IS NOT NULL AND len(toks) > 0"""
LINE_TOKENS_LATERAL_LEFT_SQL = LINE_TOKENS_LATERAL_SQL + """
UNION ALL SELECT line_id, NULL::INTEGER, NULL::VARCHAR, NULL::INTEGER FROM a WHERE line IS NULL OR len(toks) = 0"""
RESUMABLE_RUNNING_COUNT_SQL = PAIRS_SQL + """
SELECT key, count(*)::BIGINT AS n_pairs, sum(value)::BIGINT AS value_sum FROM pairs GROUP BY key"""
