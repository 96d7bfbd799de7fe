"""Player season statistics from headerless CSV lines (``score_lines``: line_no, line).

Fields: season, player, play_num, first_court, time, assists, steals, blocks,
scores. Lines are split as JVM strings split (trailing empty fields dropped),
fields are trimmed of spaces, and lines that do not give nine parseable fields
go to quarantine with their line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import parse_int32, split_keep_inner
from rivulet.sources.tables import read_table

FIELDS = ["season", "player", "play_num", "first_court", "time", "assists", "steals", "blocks",
          "scores"]
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
PLAYER_VIEW = "player_data"


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_score_lines_of(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, quarantined lines with line_no and the raw line)."""
    parts = F.transform(split_keep_inner(F.col("line")), lambda f: F.trim(f))
    staged = lines.select("line_no", "line", parts.alias("_f"))
    f = [F.get(F.col("_f"), i) for i in range(len(FIELDS))]
    typed = staged.select(
        "line_no", "line", F.size("_f").alias("_n"),
        f[0].alias("season"), f[1].alias("player"), f[2].alias("play_num"),
        parse_int32(f[3]).alias("first_court"),
        *[_decimal(f[i]).alias(FIELDS[i]) for i in range(4, 9)])
    ok = (F.col("_n") == 9)
    for name in ["first_court", "time", "assists", "steals", "blocks", "scores"]:
        ok = ok & F.col(name).isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    flagged = typed.withColumn("_ok", ok)
    parsed = flagged.where("_ok").select("line_no", *FIELDS)
    quarantined = flagged.where(~F.col("_ok")).select("line_no", "line")
    return parsed, quarantined


def score_lines_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed player statistics from the lines that parse (nine fields)."""
    parsed, _ = parse_score_lines_of(read_table(spark, sf_dir, "score_lines"))
    return parsed


def score_lines_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Player statistic lines that do not parse, with their line number."""
    _, quarantined = parse_score_lines_of(read_table(spark, sf_dir, "score_lines"))
    return quarantined


TOP_PLAYERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY num DESC, player) AS INT) AS rank, player, num
FROM (SELECT player, count(season) AS num FROM {PLAYER_VIEW} GROUP BY player
      ORDER BY num DESC, player LIMIT 3)
"""


def player_top3(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three players with the most season rows, by SQL over a named view.

    The inner ``ORDER BY ... LIMIT`` is a take-ordered: each task keeps three
    candidates, so the final numbering window sees three rows.
    """
    parsed, _ = parse_score_lines_of(read_table(spark, sf_dir, "score_lines"))
    parsed.createOrReplaceTempView(PLAYER_VIEW)
    return spark.sql(TOP_PLAYERS_SQL)


def read_score_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(parsed records, quarantined lines) of headerless text files, one record a line."""
    lines = spark.read.text(path).select(F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))
    parsed, quarantined = parse_score_lines_of(lines)
    return parsed.drop("line_no"), quarantined.select("line")


def career_report_of(records: DataFrame) -> DataFrame:
    """Records, seasons, mean and best scores of each player.

    Records that are equal in all fields count once. On ties the best season is the
    first in code-point order.
    """
    best = F.min(F.struct((-F.col("scores")).alias("worst"), "season"))
    return (records.select(*FIELDS).distinct().groupBy("player")
            .agg(F.count("*").alias("records"), F.count_distinct("season").alias("seasons"), F.avg("scores").alias("mean_scores"),
                 F.max("scores").alias("best_scores"), best.alias("_best"))
            .select("player", "records", "seasons", "mean_scores", "best_scores", F.col("_best.season").alias("best_season")))


_SCORE_PARSE_SQL = r"""
WITH s AS (SELECT line_no, line, regexp_replace(line, ',+$', '') AS t FROM score_lines),
a AS (SELECT line_no, line, CASE WHEN t = '' THEN []::VARCHAR[] ELSE
        list_transform(string_split(t, ','), lambda x: trim(x, ' ')) END AS f FROM s),
p AS (SELECT line_no, len(f) AS n, f[1] AS season, f[2] AS player, f[3] AS play_num,
        CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS first_court,
        CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[5] AS DOUBLE) END AS time,
        CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[6] AS DOUBLE) END AS assists,
        CASE WHEN regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[7] AS DOUBLE) END AS steals,
        CASE WHEN regexp_full_match(f[8], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[8] AS DOUBLE) END AS blocks,
        CASE WHEN regexp_full_match(f[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[9] AS DOUBLE) END AS scores
      FROM a),
v AS (SELECT * EXCLUDE (n) FROM p WHERE n = 9 AND first_court IS NOT NULL AND time IS NOT NULL
      AND assists IS NOT NULL AND steals IS NOT NULL AND blocks IS NOT NULL AND scores IS NOT NULL)
"""
SCORE_LINES_PARSE_SQL = _SCORE_PARSE_SQL + "SELECT * FROM v"
PLAYER_TOP3_SQL = _SCORE_PARSE_SQL + """
SELECT row_number() OVER (ORDER BY num DESC, player)::INTEGER AS rank, player, num FROM
  (SELECT player, count(season)::BIGINT AS num FROM v GROUP BY player ORDER BY num DESC, player LIMIT 3)
"""
SCORE_LINES_QUARANTINE_SQL = _SCORE_PARSE_SQL + """
SELECT line_no, line FROM score_lines WHERE line_no NOT IN (SELECT line_no FROM v)"""
PLAYER_CAREER_REPORT_SQL = _SCORE_PARSE_SQL + """,
r AS (SELECT DISTINCT * EXCLUDE (line_no) FROM v)
SELECT player, count(*) AS records, count(DISTINCT season) AS seasons, avg(scores) AS mean_scores, max(scores) AS best_scores,
       (list(season ORDER BY scores DESC, season))[1] AS best_season FROM r GROUP BY player"""
