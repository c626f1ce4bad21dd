"""Column expressions over the words of a text, shared by the text operators.

A word is a maximal run of characters other than the space and the ASCII
controls 9 to 13, so punctuation belongs to the word it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Array of the words of ``text``; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def shingle_hashes(words: Column, k: int) -> Column:
    """One 64-bit hash for each window of ``k`` words, in text order.

    Fewer than ``k`` words count as one window. No words give no window.
    ``words`` must be a lambda variable or a plain column.
    """
    n = F.size(words)

    def window(start: Column) -> Column:
        return F.xxhash64(*[F.get(words, start + j) for j in range(k)])

    return (
        F.when(n == 0, F.array().cast("array<bigint>"))
        .when(n < k, F.array(F.xxhash64(words)))
        .otherwise(F.transform(F.sequence(F.lit(0), F.greatest(n - k, F.lit(0))), window))
    )
