"""Column expressions for the two text grammars the engine reads.

Order-item lines are ``orderId,productId[,anything...]``: each of the first two
fields is an optional sign and decimal digits (any Unicode decimal digit, by its
value) within the signed 32-bit range.  Report lines are exactly
``product1,product2,count``: three optional-signed ASCII integers within the
64-bit range, nothing else.

Everything here is a built-in Spark expression, so checks run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal_digit_table() -> tuple[str, str]:
    """All Unicode decimal digits (category Nd) and their ASCII values.

    Built from the Unicode database by rule, so every script's digits map to
    0-9 by value.
    """
    chars, values = [], []
    for code in range(sys.maxunicode + 1):
        ch = chr(code)
        if code >= 0x80 and unicodedata.category(ch) == "Nd":
            chars.append(ch)
            values.append(str(unicodedata.digit(ch)))
    return "".join(chars), "".join(values)


NON_ASCII_DIGITS, NON_ASCII_DIGIT_VALUES = _decimal_digit_table()

# A signed run of ASCII digits and nothing else; \z so a trailing line
# terminator such as a carriage return is not allowed before the end.
SIGNED_ASCII_INTEGER = r"\A[+-]?[0-9]+\z"
REPORT_LINE = r"\A[+-]?[0-9]+,[+-]?[0-9]+,[+-]?[0-9]+\z"


def ascii_digits(text: Column) -> Column:
    """Replace every non-ASCII decimal digit by its ASCII digit."""
    return F.translate(text, NON_ASCII_DIGITS, NON_ASCII_DIGIT_VALUES)


def int32_field(field: Column) -> Column:
    """Parse one order-line field; null unless it is a signed 32-bit decimal."""
    digits = ascii_digits(field)
    return F.when(digits.rlike(SIGNED_ASCII_INTEGER), digits.try_cast("int")).cast("bigint")


def order_line_fields(value: Column) -> tuple[Column, Column]:
    """(order_id, product_id) of an order-item line, each null when malformed.

    The line is split on ','; fields after the second are ignored, and an absent
    field is null.  A null text gives nulls.
    """
    fields = F.split(value, ",", -1)
    return int32_field(F.get(fields, 0)), int32_field(F.get(fields, 1))



def report_line_fields(value: Column) -> tuple[Column, Column, Column]:
    """(product1, product2, pair_count) of a report line, all null when malformed."""
    fields = F.split(value, ",", -1)
    parts = [F.get(fields, i).try_cast("bigint") for i in range(3)]
    well_formed = value.rlike(REPORT_LINE) & parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull()
    return tuple(F.when(well_formed, p) for p in parts)


def report_line_numbers(value: Column, names: tuple[str, ...]) -> Column:
    """Array of one struct with the fields of a ``REPORT_LINE`` as bigints, each null beyond 64 bits."""

    def numbers(fields: Column) -> Column:
        return F.struct(*(F.get(fields, F.lit(i)).try_cast("bigint").alias(name) for i, name in enumerate(names)))

    return F.transform(F.array(F.split(value, ",")), numbers)
