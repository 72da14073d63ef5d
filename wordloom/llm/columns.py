"""Column expressions over document text shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of characters other than the six ASCII blanks.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """The text, with a missing one read as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column, F.lit(""))


def words(text: Column | str) -> Column:
    """The words of a text in order, cut at ASCII blanks only."""
    trimmed = F.btrim(text_or_empty(text), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def row_key(*columns: Column) -> list[Column]:
    """(row, row_check): 96 bits that tell rows apart by what they hold, missing values included."""
    values = [*columns, *[c.isNull() for c in columns]]
    return [F.xxhash64(*values).alias("row"), F.hash(*reversed(values)).alias("row_check")]


def uniform(*keys: Column) -> Column:
    """A repeatable draw in (0, 1) from the hash of the keys."""
    bits = F.shiftrightunsigned(F.xxhash64(*keys), 11).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(1 << 53))
