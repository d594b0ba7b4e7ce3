"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust a score.

Everything is built-in column functions.  The patterns use possessive runs and look-behinds, so a text of
any length (say a megabyte without a space) is scanned in linear time and without deep recursion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])"
LOCAL_PHONE = r"(?<![0-9+()-])(?<!\+[0-9]{1,3}[ -])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"

#: Kinds whose every checked span is reported, in output order.
CHECKED = ("email", "ip", "card", "phone")
#: Further kinds, reported when their score reaches the threshold.
SCORED = ("iban", "local_phone")

#: What a span of each kind scores once its checks hold, without any context.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
#: Words that raise the score when they stand in the few characters before a span.
CONTEXT = {
    "email": "mail|contact|write", "ip": "ip|host|server|address|login", "card": "card|visa|credit|payment",
    "phone": "phone|tel|call|fax|mobile", "iban": "iban|account|bank|transfer",
    "local_phone": "phone|tel|call|fax|mobile",
}
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 30


def luhn_ok(value: Column) -> Column:
    """13 to 19 digits, written with single blanks or hyphens between them, that pass the Luhn check."""
    digits = F.translate(value, " -", "")
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def octets_ok(value: Column) -> Column:
    """Every dotted part is at most 255, leading zeros allowed."""
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def phone_ok(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", "")).between(9, 15)


def iban_ok(value: Column) -> Column:
    """ISO 13616: first four characters moved to the end, letters as 10 to 35, remainder 1 by 97."""
    s = F.translate(value, " ", "")
    moved = F.concat(F.substring(s, 5, 40), F.substring(s, 1, 4))

    def step(acc: Column, ch: Column) -> Column:
        code = F.ascii(ch)
        return F.when(code >= 65, (acc * 100 + code - 55) % 97).otherwise((acc * 10 + code - 48) % 97)

    return F.length(s).between(15, 34) & (F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), step) == 1)


FINDERS = {
    "email": (EMAIL, lambda v: F.lit(True)), "ip": (IP, octets_ok), "card": (CARD, luhn_ok),
    "phone": (PHONE, phone_ok), "iban": (IBAN, iban_ok), "local_phone": (LOCAL_PHONE, lambda v: F.lit(True)),
}

_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def _located(text: Column, pattern: str, found: Column) -> Column:
    """The matches with their places: the lengths of the gaps between them and of the matches add up."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"),
                        F.right(part["gap"], F.lit(CONTEXT_CHARS)).alias("before"))
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), acc["spans"])
                        .otherwise(F.array_append(acc["spans"], span)).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(parts, empty, step, lambda acc: acc["spans"])


def _kind_spans(kind: str) -> Column:
    """Spans of one kind whose check holds, with scores; the text is split only where a match passed."""
    pattern, ok = FINDERS[kind]
    hit = F.col(f"{kind}_found")

    def scored(s: Column) -> Column:
        near = s["before"].rlike(rf"(?i)\b(?:{CONTEXT[kind]})")
        score = F.lit(BASE_SCORE[kind]) + F.when(near, F.lit(CONTEXT_BONUS)).otherwise(F.lit(0.0))
        return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                        s["value"].alias("value"), F.least(score, F.lit(1.0)).alias("score"))

    spans = F.when(F.exists(hit, ok), _located(F.col("text"), pattern, hit)).otherwise(F.array().cast(_SPANS))
    return F.transform(F.filter(spans, lambda s: ok(s["value"])), scored)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_score: float = 0.5) -> DataFrame:
    """One row per input row: the id and ``findings``, an array of (kind, start, end, value, score).

    Matches are leftmost and do not overlap within a kind; places count code points, the end is exclusive.
    Spans of the ``CHECKED`` kinds are all kept once their check holds; those of the ``SCORED`` kinds only
    from ``min_score`` on.  Order: kind as listed, then start.  A null text counts as empty and gives an empty
    array; repeated rows each give their own row; other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # one cheap look for the sign or digits without which no pattern of the kind can match
    rows = rows.select("id", "text", F.contains("text", F.lit("@")).alias("has_at"),
                       F.col("text").rlike("[0-9]").alias("has_digit"))
    found = rows.select("id", "text", *[
        F.when(F.col("has_at" if k == "email" else "has_digit"), F.regexp_extract_all("text", F.lit(p), F.lit(0)))
        .otherwise(F.array().cast("array<string>")).alias(f"{k}_found") for k, (p, _) in FINDERS.items()])
    kinds = [_kind_spans(k) if k in CHECKED else F.filter(_kind_spans(k), lambda s: s["score"] >= min_score)
             for k in FINDERS]
    return found.select(F.col("id").alias(id_col), F.concat(*kinds).alias("findings"))


def as_text(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summarize(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts of each checked kind, a digest of the checked spans, and all spans as text."""

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    checked = F.filter("findings", lambda s: s["kind"].isin(*CHECKED))
    return found.select(id_col, *map(count, CHECKED), F.sha2(as_text(checked), 256).alias("base_sha256"),
                        as_text(F.col("findings")).alias("spans"), "findings")
