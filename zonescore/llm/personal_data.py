"""Find personal data in texts.

Regular expressions propose spans; checksums confirm them (Luhn for cards,
mod 97 for bank accounts); words close before a span raise its score. Spans
that the rules alone settle are always reported, the others from a score on.

Where a pattern below could start inside a longer run, it is anchored to the
run's start and takes the run whole. This changes no match, and keeps long runs
from taking quadratic time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.llm.spans import labelled, located, written
from zonescore.llm.tables import documents, once

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

#: Characters of an account number by its country, blanks not counted.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_SIZED = "|".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])" for n, codes in ACCOUNT_LENGTHS.items())
#: A number ends where its country's do, so that a word after it isn't taken for a part; others end at the last possible place.
ACCOUNT = rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_SIZED}|[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}(?![A-Za-z0-9]))"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
VALID_ADDRESS = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"

KINDS = ["email", "ip", "card", "phone", "account", "national_id", "short_card"]
BASE = KINDS[:4]
#: Score of a proposed span by itself, and the words that raise it by 0.5 when close before it.
PROPOSED = {
    "account": (0.7, "iban|account|bank|transfer"),
    "national_id": (0.3, "ssn|social security|national id|tax id"),
    "short_card": (0.2, "card|visa|amex|credit|debit|payment"),
}
LEAST_SCORE, NEARBY = 0.6, 40


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def value(i: Column) -> Column:
        digit = F.ascii(F.substring(digits, F.length(digits) - i, F.lit(1))) - 48
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.length(digits) - 1), value), F.lit(0), lambda a, b: a + b) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an international account number without blanks has the check digits it should."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def step(left: Column, i: Column, own: Column) -> Column:
        code = F.ascii(F.substring(own, i, F.lit(1)))
        return F.when(code < 65, left * 10 + code - 48).otherwise(left * 100 + code - 55) % 97

    return once(moved, lambda own: F.aggregate(F.sequence(F.lit(1), F.length(own)), F.lit(0), lambda a, i: step(a, i, own)) == 1)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _numbers(spans: Column, least: int, most: int) -> Column:
    """Spans with so many digits that pass the Luhn check."""
    fits = lambda d: F.when(F.length(d).between(least, most), luhn(d)).otherwise(False)
    return F.filter(spans, lambda x: once(_digits(x["value"]), fits))


def _scored(text: Column, kind: str, spans: Column) -> Column:
    score, hints = PROPOSED[kind]

    def enough(x: Column) -> Column:
        start = F.greatest(x["start"] - NEARBY, F.lit(0))
        before = F.lower(F.substring(text, start + 1, x["start"] - start))
        return F.lit(score) + F.when(before.rlike(hints), 0.5).otherwise(0.0) >= LEAST_SCORE

    return F.filter(spans, enough)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's personal data.

    Returns ``id_col`` and ``found``: an array of spans with ``kind``, ``start``
    and ``end`` in code points (end exclusive), by kind and start. A null text
    counts as empty. Repeated rows are searched each. Other columns aren't read.
    """
    text = F.col("text")
    read = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    numbers = read.select(
        "id",
        "text",
        F.when(text.contains("@"), located(text, EMAIL)).alias("email"),
        F.filter(located(text, ADDRESS), lambda x: x["value"].rlike(VALID_ADDRESS)).alias("ip"),
        located(text, CARD).alias("number"),
        F.when(text.contains("+"), F.filter(located(text, PHONE), lambda x: F.length(_digits(x["value"])).between(8, 15))).alias("phone"),
        F.filter(located(text, ACCOUNT), lambda x: mod_97(F.replace(x["value"], F.lit(" "), F.lit("")))).alias("account"),
        located(text, NATIONAL_ID).alias("national_id"),
    )
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    spans = {
        "email": F.coalesce("email", none),
        "ip": F.col("ip"),
        "card": _numbers(F.col("number"), 16, 19),
        "phone": F.coalesce("phone", none),
        "account": _scored(text, "account", F.col("account")),
        "national_id": _scored(text, "national_id", F.col("national_id")),
        "short_card": _scored(text, "short_card", _numbers(F.col("number"), 13, 15)),
    }
    return numbers.select(F.col("id").alias(id_col), labelled(KINDS, spans, by_kind=True).alias("found"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and places of personal data."""
    found = personal_data(documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda x: x["kind"].isin(BASE))
    return found.select("doc_id", *map(count, BASE), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
