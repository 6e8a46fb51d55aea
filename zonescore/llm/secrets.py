"""Find secrets in texts: known forms, and tokens that look drawn at random.

A token of letters and digits gets the alphabet of the encoding that it seems
to be in (hexadecimal, base 32, letters and digits, or base 64). Three tests
ask whether it could be a uniform draw from that alphabet: chi-squared on how
often each character occurs, runs on the order of its lower and upper half,
and serial correlation of neighbours. Their sum gives a p-value.

Random tokens have evenly spread p-values, ordinary ones pile up near zero.
So the upper half of all p-values tells how many tokens of a length class are
random, and with that which share of the tokens above any bound is not. Each
length class gets the lowest bound that keeps this share small: short tokens,
which prove little, need a higher p-value than long ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.llm.spans import labelled, located, total, written
from zonescore.llm.tables import documents, once, stored

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: The least lengths are part of the patterns where a shorter match could only be dropped.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
#: A token with both a letter and a digit.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+"

KINDS = ["assign", "access", "hex", "random"]
BASE = KINDS[:3]

_DIGITS, _SMALL = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_ALPHABETS = [
    ("^[0-9a-f]+$", _DIGITS + "abcdef"),
    ("^[0-9A-F]+$", _DIGITS + "ABCDEF"),
    ("^[A-Z2-7]+$", _SMALL.upper() + "234567"),
    ("^[A-Za-z0-9]+$", _DIGITS + _SMALL.upper() + _SMALL),
    ("^[A-Za-z0-9+/]+$", _SMALL.upper() + _SMALL + _DIGITS + "+/"),
    ("", _SMALL.upper() + _SMALL + _DIGITS + "-_+/"),
]
#: Lower ends of the length classes, and p-value bins per class.
LENGTHS, BINS = (20, 32, 48, 96), 20


def _battery(token: Column, alphabet: str) -> Column:
    """The p-value of a token as a uniform draw from ``alphabet``."""
    size = len(alphabet)
    n = F.length(token).cast("double")
    letters = F.array(*[F.lit(c) for c in alphabet])
    squares = total(F.transform(letters, lambda c: F.pow(n - F.length(F.replace(token, c, F.lit(""))), 2)))
    chi = (squares * size / n - n - (size - 1)) / (2 * (size - 1)) ** 0.5
    values = F.transform(F.sequence(F.lit(1), F.length(token)), lambda i: F.instr(F.lit(alphabet), F.substring(token, i, F.lit(1))))

    def order(v: Column) -> Column:
        upper = lambda x: x > size // 2
        pairs = F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = total(F.transform(pairs, lambda p: F.when(upper(p["a"]) != upper(p["b"]), 1.0).otherwise(0.0)))
        middle, spread = (size + 1) / 2, (size * size - 1) / 12
        product = total(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle)))
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = product / (F.sqrt(n - 1) * spread)
        return runs * runs + serial * serial

    battery = chi * chi + once(values, order)
    # Upper tail of chi-squared with three degrees of freedom (Wilson-Hilferty, logistic).
    z = (F.cbrt(battery / 3) - (1 - 2 / 27)) / (2 / 27) ** 0.5
    return 1 / (1 + F.exp(1.702 * z))


def randomness(token: Column) -> Column:
    """The p-value of a token as a random string in the encoding that it seems to be in."""
    out = None
    for pattern, alphabet in _ALPHABETS:
        value = _battery(token, alphabet)
        out = F.when(token.rlike(pattern), value) if out is None else out.when(token.rlike(pattern), value)
    return out


def _bounds(tokens: DataFrame, false_share: float) -> list[float]:
    """For each length class, the lowest p-value at which tokens count as random; above 1 if none do."""
    counts = {(r["size"], r["bin"]): r["count"] for r in tokens.groupBy("size", "bin").count().collect()}
    out = []
    for size in range(len(LENGTHS)):
        own = [counts.get((size, b), 0) for b in range(BINS)]
        random = 2 * sum(own[BINS // 2 :]) / BINS
        bound = BINS + 1
        for b in range(BINS - 1, -1, -1):
            above = sum(own[b:])
            if above and above - random * (BINS - b) <= false_share * above:
                bound = b
        out.append(bound / BINS)
    return out


def secrets(docs: DataFrame, false_share: float = 0.05, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's secrets.

    Returns ``id_col`` and ``found``: an array of spans with ``kind``, ``start``
    and ``end`` in code points (end exclusive), by start and kind. At most
    about ``false_share`` of the spans of kind ``random`` are ordinary tokens.
    A null text counts as empty. Repeated rows are searched each. Other
    columns aren't read.
    """
    text = F.col("text")
    read = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = lambda x: sum(F.when(x["end"] - x["start"] >= n, 1).otherwise(0) for n in LENGTHS) - 1
    token = lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), size(x).alias("size"), randomness(x["value"]).alias("p"))
    found = stored(
        read.select(
            "id",
            F.filter(located(text, ASSIGNED), lambda x: F.length(F.regexp_extract(x["value"], ASSIGNED, 1)) >= 6).alias("assign"),
            F.when(text.contains("AKIA"), located(text, ACCESS)).alias("access"),
            located(text, HEXADECIMAL).alias("hex"),
            F.transform(located(text, TOKEN), token).alias("tokens"),
        )
    )
    tokens = found.select(F.explode("tokens").alias("x")).select("x.size", F.least(F.floor(F.col("x.p") * BINS), F.lit(BINS - 1)).alias("bin"))
    # Four classes of twenty bins, however large the corpus.
    bounds = F.array(*[F.lit(b) for b in _bounds(tokens, false_share)])
    spans = {
        "assign": F.col("assign"),
        "access": F.coalesce("access", F.array().cast("array<struct<start:int,end:int,value:string>>")),
        "hex": F.col("hex"),
        "random": F.filter("tokens", lambda x: x["p"] >= F.get(bounds, x["size"])),
    }
    return found.select(F.col("id").alias(id_col), labelled(KINDS, spans, by_kind=False).alias("found"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and places of secrets."""
    found = secrets(documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda x: x["kind"].isin(BASE))
    return found.select("doc_id", *map(count, BASE), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
