"""Personal data: fixed patterns, plus candidates judged by weakly supervised labelers.

Four patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Other places may be personal too: long numbers (identity, account or local phone
numbers, or else prices and versions), dates (of birth, or of anything else), street
addresses and names. Several simple labelers vote on each: patterns, a gazetteer of
calling codes, street words and given names, and the words before the place.
Expectation-maximisation estimates from their agreement how reliable each labeler
is, and how likely each candidate is personal. From these probabilities a classifier
over the candidate's shape, the words before it and the gazetteer is trained for each
kind, which decides on each candidate.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import bound, documents, running, saved, span_text

LOCAL = "[A-Za-z0-9._%+-]"
# Possessive quantifiers and look-behinds give the same matches as plain ones here,
# in time proportional to the text.
EMAIL = rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"(?<![A-Za-z0-9.+_-])[0-9](?:[\x20./-]?[0-9]){6,}+(?![A-Za-z_@])"
# Given names that are common in English, German, French or Spanish.
GIVEN_NAMES = """
    Alexander Alice Amanda Amy Ana Andrea Andreas Andrew Angela Anna Anne Anthony Antonio Barbara Benjamin Brian
    Carlos Carmen Catherine Charles Charlotte Christian Christine Christopher Claudia Daniel David Deborah Dennis
    Donald Dorothy Edward Elena Elizabeth Emily Emma Eric Francisco Frank Gabriel George Hannah Hans Heather Helen
    Helga Isabel Jack Jacob James Jan Jason Javier Jean Jennifer Jessica Johann John Jonathan Jorge Jose Joseph
    Joshua Juan Julia Julie Karen Karl Katharina Kevin Klaus Larry Laura Linda Lisa Louis Lucas Luis Manuel Margaret
    Maria Marie Mark Martin Mary Matthew Melissa Michael Michelle Miguel Monika Nancy Nicolas Nicole Olivia Pablo
    Patricia Patrick Paul Pedro Peter Petra Philippe Pierre Rachel Rebecca Richard Robert Ruth Samuel Sandra Sarah
    Sofia Sophie Stefan Stephanie Stephen Steven Susan Thomas Timothy Ursula Victoria Walter William Wolfgang""".split()
# Words for streets; the second group also has other meanings.
STREET_WORDS = "Street|Avenue|Road|Lane|Boulevard|rue|calle|avenida"
OTHER_STREET_WORDS = "St|Ave|Rd|Drive|Court|Place|Square|Way|Park|place"
GERMAN_STREET = r"(?:stra(?:ß|ss)e|gasse|allee|weg|platz)"
# Capitalised words that precede a name or begin a sentence, but are no part of a name.
NO_NAME = "The|This|That|These|In|On|At|For|And|But|If|When|Call|Dear|Contact|Mr|Mrs|Ms|Dr|Herr|Frau|Madame|Monsieur|Der|Die|Das|Le|La|Les|El|Los"

WORD = r"\p{Lu}\p{Ll}++"
DATE = r"(?:[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2})(?![0-9./-]*[0-9])"
ADDRESS = (rf"[0-9]{{1,5}}[a-z]?,?\x20(?:(?:{WORD}\x20){{1,3}}(?:{STREET_WORDS}|{OTHER_STREET_WORDS})"
           rf"|(?:rue|avenue|boulevard|place)(?:\x20\p{{L}}++){{1,3}})(?!\p{{L}})")
LOCAL_ADDRESS = rf"(?:\p{{Lu}}\p{{Ll}}+{GERMAN_STREET}|(?:Calle|Avenida|Via)\x20{WORD})\x20[0-9]{{1,4}}(?![0-9])"
NAME = rf"(?!(?:{NO_NAME})\x20){WORD}(?:[\x20-]{WORD}){{1,2}}+(?!\p{{L}})"
# The first that fits at a place counts, so candidates never overlap. Most places are
# ruled out by their first character.
CANDIDATE = rf"(?=[0-9\p{{Lu}}])(?<![\p{{L}}0-9.+_-])(?:{DATE}|{ADDRESS}|{NUMBER}|{LOCAL_ADDRESS}|{NAME})"
KINDS = ("email", "ip", "card", "phone", "number", "date", "address", "name")
JUDGED = KINDS[4:]

CALLING_CODES = ("001", "0033", "0034", "0039", "0041", "0043", "0044", "0049")
# Words right before a candidate that speak for and against it.
CUES = {
    "number": ("phone|tel|mobile|call|fax|ssn|passport|account|konto|telefon|compte|carte|tarjeta|cuenta|card|contact",
               "isbn|issn|version|page|order|invoice|price|total|token|hash|id|no|nr|year"),
    "date": ("born|birth|birthday|dob|geboren|geb|née?|née? le|nacid[oa]|nacid[oa] el",
             "on|from|until|since|updated|published|released|version|date|am|vom|le|el"),
    "address": ("at|address|home|lives|wohnt|wohnhaft|adresse|habite|dirección|vive", "page|chapter|figure|table|version|no"),
    "name": ("mr|mrs|ms|dr|herr|frau|madame|monsieur|señora?|name|name is|dear|contact|by|from|patient|heiße|appelle|llamo",
             "the|in|of|at|university|company|der|die|das|la|les|los"),
}
SPAN = "struct<kind: string, start: int, end: int, found: string, before: string>"


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern with their places in code points.

    The texts between the matches give the places: each match ends where the
    lengths of all parts up to it end.
    """
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern)

    def placed(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda p: F.char_length(p["between"]) + F.char_length(p["found"])), lambda a, b: a + b)
        return F.zip_with(parts, ends, lambda p, end: F.struct(
            F.lit(kind).alias("kind"), (end - F.char_length(p["found"])).alias("start"), end.alias("end"),
            p["found"].alias("found"), F.right(p["between"], F.lit(24)).alias("before")))

    return bound(F.filter(F.arrays_zip(found.alias("found"), between.alias("between")), lambda p: p["found"].isNotNull()), placed)


def candidates(text: Column) -> Column:
    """Numbers, dates, addresses and names that may be personal."""
    kind = lambda s: F.when(~s["found"].rlike("[0-9]"), "name").when(s["found"].rlike(r"\p{L}"), "address") \
        .when(s["found"].rlike(f"^{DATE}$"), "date").otherwise("number")
    return F.transform(matches(text, CANDIDATE, ""), lambda s: s.withField("kind", kind(s)))


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others, by start.

    In the order of all starts, a span is free where no other one before it ends
    behind its start and the next other one starts behind its end.
    """
    marks = F.array_sort(F.concat(*[F.transform(side, lambda s: F.struct(
        s["start"].alias("start"), F.lit(own).alias("own"), s.alias("span"))) for own, side in ((0, others), (1, spans))]))

    def free(all_: Column) -> Column:
        ends = running(F.transform(all_, lambda m: F.when(m["own"] == 0, m["span"]["end"]).otherwise(0)), F.greatest)
        starts = F.reverse(running(F.reverse(F.transform(
            all_, lambda m: F.when(m["own"] == 0, m["start"]).otherwise(2**31 - 1))), F.least))
        kept = F.filter(F.arrays_zip(all_.alias("mark"), ends.alias("before"), starts.alias("after")), lambda x: (
            x["mark"]["own"] == 1) & (x["before"] <= x["mark"]["start"]) & (x["after"] >= x["mark"]["span"]["end"]))
        return F.transform(kept, lambda x: x["mark"]["span"])

    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(bound(marks, free))


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["found"], "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    place = F.sequence(F.lit(1), F.char_length(digits))

    def value(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(i % 2 == 1, digit).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))

    return F.aggregate(F.transform(place, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def pattern_spans(text: Column) -> Column:
    """E-mail and IP addresses, cards and phone numbers, by start and then by kind."""
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    none = F.array().cast(f"array<{SPAN}>")
    email = F.when(text.contains("@"), matches(text, EMAIL, "email")).otherwise(none)
    ip = F.filter(matches(text, IP, "ip"), lambda s: s["found"].rlike(rf"^{octet}(?:\.{octet}){{3}}$"))
    card = F.filter(matches(text, CARD, "card"),
                    lambda s: F.when(F.char_length(_digits(s)).between(14, 19), _luhn(_digits(s))).otherwise(False))
    phone = F.when(text.contains("+"), F.filter(
        matches(text, PHONE, "phone"), lambda s: F.char_length(_digits(s)).between(10, 15))).otherwise(none)
    return F.concat(email, ip, card, phone)


def in_order(spans: Column) -> Column:
    """Spans by start and then in the order of ``KINDS``."""
    rank = F.lit(0)
    ranks = lambda s: sum((F.when(s["kind"] == k, i).otherwise(0) for i, k in enumerate(KINDS)), rank)
    return F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), ranks(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _cue(s: Column) -> Column:
    """Whether the words before a candidate speak for (1) or against it (2)."""
    vote = F.lit(0)
    for kind, sides in CUES.items():
        # Short words of other kinds than numbers count only as whole words.
        start = "" if kind == "number" else r"(?<!\p{L})"
        personal, other = (s["before"].rlike(rf"(?i){start}(?:{words})[^0-9\p{{L}}]{{0,4}}$") for words in sides)
        vote = F.when(s["kind"] == kind, F.when(personal, 1).when(other, 2).otherwise(0)).otherwise(vote)
    return vote


def _known(s: Column) -> Column:
    """Whether the gazetteer has a part of the candidate."""
    return F.when(s["kind"] == "number", _digits(s).rlike(f"^(?:{'|'.join(CALLING_CODES)})")) \
        .when(s["kind"] == "address", s["found"].rlike(rf"(?i)(?<!\p{{L}})(?:{STREET_WORDS})(?!\p{{L}})|{GERMAN_STREET}\x20|^Via\x20")) \
        .when(s["kind"] == "name", s["found"].rlike(rf"(?<!\p{{L}})(?:{'|'.join(GIVEN_NAMES)})(?!\p{{L}})")).otherwise(False)


# Each labeler says 1 (personal), 2 (something else) or 0 (no opinion).
LABELERS = {
    "grouped_identity": lambda s: F.when(s["found"].rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), 1).otherwise(0),
    "other_use": lambda s: F.when((s["kind"] == "number") & s["found"].rlike(
        r"^(?:(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}.*|[0-9]+\.[0-9]+)$"), 2)
        .when((s["kind"] == "name") & s["found"].rlike(r"^(\p{L}+)[\x20-]\1(?!\p{L})"), 2).otherwise(0),
    "gazetteer": lambda s: F.when(_known(s), 1).otherwise(0),
    "words_before": _cue,
    "length": lambda s: F.when(s["kind"] != "number", 0).when(F.char_length(_digits(s)) > 19, 2)
        .when(F.char_length(_digits(s)).between(9, 12), 1).otherwise(0),
}


def estimate(votes: dict[int, int], rounds: int = 30) -> dict[int, float]:
    """Probability of being personal for each combination of votes.

    ``votes`` counts the combinations, written as numbers to base 3; there are at
    most 3 to the number of labelers. Expectation-maximisation alternates between
    the labelers' reliabilities and these probabilities, from a majority vote.
    Candidates of which at most the length speaks for it count as not personal, and
    labelers as rather right than wrong; this tells the two sides apart.
    """
    split = {v: [v // 3**i % 3 for i in range(len(LABELERS))] for v in votes}
    personal = {v: (p.count(1) + 0.5) / (p.count(1) + p.count(2) + 1) for v, p in split.items()}
    untold = {0, 3**list(LABELERS).index("length")}
    personal |= {v: 0.0 for v in untold if v in votes}
    # Counts that each vote starts with, by whether the candidate is personal.
    before = {True: (1.0, 1.0, 0.1), False: (1.0, 0.1, 1.0)}
    total = sum(votes.values())
    for _ in range(rounds):
        share = {True: sum(before[True]) + sum(n * personal[v] for v, n in votes.items())}
        share[False] = total + sum(before[True]) + sum(before[False]) - share[True]
        chance = {(i, vote, side): (before[side][vote] + sum(n * (personal[v] if side else 1 - personal[v]) for v, n in votes.items()
                                                           if split[v][i] == vote)) / share[side]
                  for i in range(len(LABELERS)) for vote in range(3) for side in (True, False)}
        for v, p in split.items():
            if v in untold:
                continue
            odds = math.log(share[True] / share[False]) + sum(
                math.log(chance[i, vote, True] / chance[i, vote, False]) for i, vote in enumerate(p) if vote)
            personal[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return personal


def _shape(span: Column) -> Column:
    """What the classifier sees: digits, separators and the character before, as a number below 256."""
    digits = F.least(F.char_length(_digits(span)), F.lit(31))
    separator = F.when(span["found"].contains("-"), 1).when(span["found"].contains(" "), 2) \
        .when(span["found"].rlike("[./]"), 3).otherwise(0)
    return digits * 8 + separator * 2 + span["before"].rlike(r"[:=#]\s*$").cast("int")


def _features(vote: int, shape: int) -> np.ndarray:
    """Shape, gazetteer and words before a candidate as zeros and ones, and a constant."""
    row = np.zeros(32 + 4 + 1 + 2 * 2 + 1)
    row[[shape // 8, 32 + shape // 2 % 4, -1]] = 1
    row[36] = shape % 2
    for i, name in enumerate(("gazetteer", "words_before")):
        opinion = vote // 3**list(LABELERS).index(name) % 3
        if opinion:
            row[36 + 2 * i + opinion] = 1
    return row


def classify(seen: dict[tuple[int, int], int], personal: dict[int, float], rounds: int = 500) -> list[tuple[int, int]]:
    """The combinations of votes and shape that a logistic regression takes for personal.

    ``seen`` counts the combinations and ``personal`` has the probability for each
    vote. Steps use an upper bound of the curvature, so that each one is an improvement.
    """
    if not seen:
        return []
    x = np.array([_features(*key) for key in seen])
    n = np.array(list(seen.values()), dtype=float)
    wanted = np.array([personal[vote] for vote, _ in seen])
    step = np.linalg.inv((x.T * n / 4) @ x + np.eye(x.shape[1]))
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += step @ (x.T @ (n * (wanted - chance)) - weights)
    return [key for key, score in zip(seen, x @ weights) if score > 0]


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """Find the personal data of every document.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per input row with the
    count of each pattern, a digest of their spans, and all spans including the
    numbers, dates, addresses and names that the trained classifiers take for
    personal. Those never overlap a pattern's span. Null and empty texts have no
    spans, and an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    base = docs.select("doc_id", pattern_spans(text).alias("base"), candidates(text).alias("judged"))
    vote = lambda s: sum((rule(s) * 3**i for i, rule in enumerate(LABELERS.values())), F.lit(0))
    rows = saved(base.select("doc_id", in_order(F.col("base")).alias("base"), F.transform(
        apart_from(F.col("judged"), F.col("base")), lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            vote(s).alias("vote"), _shape(s).alias("shape"))).alias("judged")))

    # One row for each kind, combination of votes and shape: at most 4 * 3^5 * 256, and a few hundred in practice.
    counts = rows.select(F.explode("judged").alias("s")).groupBy("s.kind", "s.vote", "s.shape").agg(F.count("*").alias("n")).collect()
    taken = {}
    for kind in JUDGED:
        seen = {(r.vote, r.shape): r.n for r in counts if r.kind == kind}
        votes: Counter[int] = Counter()
        for (combination, _), n in seen.items():
            votes[combination] += n
        taken[kind] = [combination * 256 + shape for combination, shape in classify(seen, estimate(votes))]

    def is_personal(s: Column) -> Column:
        result = F.lit(False)
        for kind, codes in taken.items():
            result = F.when(s["kind"] == kind, (s["vote"] * 256 + s["shape"]).isin(codes)).otherwise(result)
        return result

    spans = in_order(F.concat("base", F.transform(F.filter("judged", is_personal), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))))
    return rows.select(
        "doc_id", *[F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]],
        F.sha2(span_text(F.col("base")), 256).alias("base_sha256"), span_text(spans).alias("spans"))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    return scan_personal_data(documents(spark, base))
