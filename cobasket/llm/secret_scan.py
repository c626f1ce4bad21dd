"""Finds passwords, tokens and keys in texts.

Three patterns find values that are secrets by their form. Besides, every value that a
text presents as a credential is judged by how many guesses it would take: the cheapest
way to build it from words, dates, repeated characters, neighbouring keys and single
characters. Placeholders and plain words are cheap; real secrets are not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in their order, with the shortest length of what the last group, or else the whole match, holds.
PATTERNS = {
    "assign": (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
VALUE = "value"
KINDS = [*PATTERNS, VALUE]

#: What introduces a credential, and the value: up to the closing quote, or else to white space.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|auth)[_\x20-]?key)["']?"""
    r"""\x20*(?::=|=>|[:=])\x20*(?!["']?[a-z]+://)(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'<>]+))""",
    re.I | re.A,
)
#: A value that takes this many bits of guesses is a secret.
SECRET_BITS = 33.0

#: A word is known if it makes up this share of all words, so there are 1 / SHARE at most.
WORD_SHARE = 1e-5
WORD_LENGTHS = range(3, 33)
#: Words of placeholders and common passwords, whatever the corpus.
PASSWORD_WORDS = """
abc access account admin administrator apikey auth bar baz changeme client credential database default demo dragon
dummy example fake foo guest hello here hidden iloveyou insert key letmein login love master mock monkey my none null
pass passphrase passwd password placeholder princess private pwd redacted removed replace root sample secret server
service shadow string sunshine super test token undefined user username value welcome your
""".split()
PASSWORD_WORD_BITS = math.log2(len(PASSWORD_WORDS))

KEY_ROWS = ["`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz"]
NEXT_KEY = {a + b for row in KEY_ROWS for a, b in zip(row, row[1:])} | {b + a for row in KEY_ROWS for a, b in zip(row, row[1:])}
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")

MONTH, DAY, BETWEEN = r"(?:1[0-2]|0?[1-9])", r"(?:[12]\d|3[01]|0?[1-9])", r"[-/._]?"
DATE = re.compile(rf"(?:19|20)\d\d(?:{BETWEEN}{MONTH}{BETWEEN}{DAY})?|{DAY}{BETWEEN}{MONTH}{BETWEEN}(?:19|20)?\d\d", re.A)
YEAR_BITS, DATE_BITS = math.log2(200), math.log2(200 * 365 * 4)


def character_bits(c: str) -> float:
    """Bits of one character that follows from nothing."""
    return math.log2(10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 33 if c.isascii() else 100)


def runs(value: str, belongs) -> Iterator[tuple[int, int]]:
    """Start and end of each longest stretch whose neighbours all satisfy ``belongs``."""
    start = 0
    for i in range(1, len(value) + 1):
        if i == len(value) or not belongs(value[i - 1], value[i]):
            if i - start > 2:
                yield start, i
            start = i


def guess_bits(value: str, words: dict[str, float]) -> float:
    """Logarithm of the guesses for ``value`` by its cheapest segmentation; ``words`` has the bits of known words."""
    plain = "".join(c if len(c.lower()) != 1 else c.lower() for c in value)
    readable = plain.translate(LOOKALIKES)
    spans: dict[int, list[tuple[int, float]]] = {}
    for start, end in runs(plain, str.__eq__):
        spans.setdefault(start, []).append((end, character_bits(plain[start]) + math.log2(end - start)))
    for start, end in runs(plain, lambda a, b: a + b in NEXT_KEY):
        spans.setdefault(start, []).append((end, character_bits(plain[start]) + math.log2(2 * (end - start))))
    for i in range(len(plain)):
        if found := DATE.match(plain, i):
            spans.setdefault(i, []).append((found.end(), YEAR_BITS if found.end() - i == 4 else DATE_BITS))

    best = [0.0] + [math.inf] * len(plain)
    for i, c in enumerate(value):
        best[i + 1] = min(best[i + 1], best[i] + character_bits(c))
        for end, bits in spans.get(i, ()):
            best[end] = min(best[end], best[i] + bits)
        if readable[i].isalpha():
            for end in range(i + WORD_LENGTHS.start, min(i + WORD_LENGTHS.stop, len(plain) + 1)):
                bits = words.get(plain[i:end])
                if bits is None and (bits := words.get(readable[i:end])) is not None:
                    bits += 1
                if bits is not None:
                    capitals = sum(map(str.isupper, value[i:end]))
                    best[end] = min(best[end], best[i] + bits + (capitals > 0) + (0 < capitals - value[i].isupper() < end - i - 1) * capitals)
    return best[-1]


def pattern_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, kind and end of all matches that are long enough; shorter ones still use up their characters."""
    for k, (pattern, flags, least) in enumerate(PATTERNS.values()):
        for m in re.finditer(pattern, text, flags):
            if len(m[m.re.groups]) >= least:
                yield m.start(), k, m.end()


def value_spans(text: str, words: dict[str, float]) -> Iterator[tuple[int, int, int]]:
    """Start, kind and end of the credentials in ``text`` that are hard to guess."""
    for m in CONTEXT.finditer(text):
        if guess_bits(m[m.lastindex], words) >= SECRET_BITS:
            yield m.start(m.lastindex), len(PATTERNS), m.end(m.lastindex)


def known_words(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """Bits of each word that is frequent in ``docs``, and of words common in passwords.

    A word counts one time less than it occurs, so that a secret doesn't vouch for itself.
    """
    word = F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,32}"), F.lit(0))).alias("word")
    counts = docs.select(word).groupBy("word").count()
    total = counts.agg(F.sum("count")).first()[0] or 1
    frequent = counts.where(F.col("count") - 1 >= total * WORD_SHARE).collect()  # 1 / WORD_SHARE rows at most
    words = {r["word"]: math.log2(total / (r["count"] - 1)) for r in frequent}
    return words | {w: min(PASSWORD_WORD_BITS, words.get(w, math.inf)) for w in PASSWORD_WORDS}


def secrets(text: Column, words: dict[str, float]) -> Column:
    """Array of ``start``, ``kind`` and ``end`` of each secret in ``text``, in this order.

    Offsets count code points, and the end is exclusive; ``kind`` is a place in ``KINDS``.
    """
    broadcast = {**words}

    @F.pandas_udf("array<struct<start int, kind int, end int>>")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted([*pattern_spans(t), *value_spans(t, broadcast)]))

    return find(F.coalesce(text, F.lit("")))


def with_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``secrets``, which replaces one of that name.

    Texts without a secret, empty ones and null ones have an empty array. Repeated rows
    get the same result each. An empty table gives no rows.
    """
    return docs.withColumn("secrets", secrets(F.col(text), known_words(docs, text)))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def number_of(spans: Column, kind: str) -> Column:
    """How many of ``spans`` are of ``kind``."""
    # A function of two arguments would get each span's place as the second one.
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all ``documents`` in ``folder``: counts by pattern, and where they are."""
    docs = with_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    by_pattern = F.filter("secrets", lambda s: s["kind"] < len(PATTERNS))
    counts = [number_of(F.col("secrets"), kind).alias(f"n_{kind}") for kind in KINDS]
    return docs.select("doc_id", *counts, F.sha2(written(by_pattern), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
