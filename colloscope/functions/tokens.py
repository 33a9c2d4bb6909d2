"""Tokenising raw n-gram lines and parsing their count fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A token is a maximal run free of space, TAB, LF, VT, FF and CR.  In Java
# regular expressions \s is exactly that set, so \S+ matches a token; any
# other character, including a no-break space, belongs to a token.
TOKEN_PATTERN = r"\S+"

# A count field must be a plain base-10 integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def tokens(value: Column | str) -> Column:
    """Array of the maximal whitespace-free runs of a line, in order."""
    value = F.col(value) if isinstance(value, str) else value
    return F.regexp_extract_all(value, F.lit(TOKEN_PATTERN), 0)


def with_tokens(df: DataFrame, *keep: str, value: str = "value", name: str = "t") -> DataFrame:
    """The kept columns plus the line's tokens as one array column, computed once.

    Filters on the tokens then reuse the array instead of running the
    regular expression again for every reference.
    """
    # A one-element explode, as in with_column_once, keeps the array from being inlined.
    return df.select(*keep, F.explode(F.array(tokens(value))).alias(name))


def is_integer_text(text: Column) -> Column:
    """True when the text is a base-10 integer that fits in 64 bits."""
    return text.rlike(INTEGER_PATTERN) & text.try_cast("long").isNotNull()


def parse_count(text: Column, what: str = "occurrences") -> Column:
    """Parse a count token as a 64-bit integer, failing the job on anything else.

    A malformed count on a line that survives filtering is a delivery error
    the caller must see, so it raises instead of turning into NULL.
    """
    return F.when(text.rlike(INTEGER_PATTERN), text.cast("long")).otherwise(
        F.raise_error(F.concat(F.lit(f"malformed {what} count: '"), text, F.lit("'")))
    )


def try_parse_count(text: Column) -> Column:
    """Parse a count token as a 64-bit integer, or NULL when it is not one."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))
