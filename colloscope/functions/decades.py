"""Decade labels derived from year labels by string edit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A regular label such as 1980-1989: three digits, 0, dash, the same three digits, 9.
REGULAR_DECADE_PATTERN = r"^[0-9]{3}0-[0-9]{3}9$"


def decade_of(year: Column) -> Column:
    """Replace the year's last character with a 0-9 range: 1987 -> 1980-1989.

    The year is never validated, so 987 gives 980-989, a one-character year
    gives 0-9 and a word in the year position gives its own label.
    """
    prefix = F.left(year, F.length(year) - 1)
    return F.concat(prefix, F.lit("0-"), prefix, F.lit("9"))


def is_regular_decade(decade: Column) -> Column:
    """True for labels that come from a four-digit year."""
    return decade.rlike(REGULAR_DECADE_PATTERN) & (
        F.substring(decade, 1, 3) == F.substring(decade, 6, 3)
    )


def shifted_decade(decade: Column, step: int) -> Column:
    """Label of the decade `step` decades away from a regular one; NULL for a non-numeric label."""
    prefix = (F.substring(decade, 1, 3).try_cast("int") + step).cast("string")
    return F.concat(prefix, F.lit("0-"), prefix, F.lit("9"))


def previous_decade(decade: Column) -> Column:
    """Label of the decade before a regular one: 1980-1989 -> 1970-1979."""
    return shifted_decade(decade, -1)


def next_decade(decade: Column) -> Column:
    """Label of the decade after a regular one: 1980-1989 -> 1990-1999."""
    return shifted_decade(decade, 1)
