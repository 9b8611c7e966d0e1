"""Column expressions for parsing numbers from strings.

Each cast is guarded by a regex, because Spark's cast also accepts tabs and line breaks around the
digits, and because a failed cast is far more expensive than a failed match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"\A *[+-]?[0-9]+ *\z"
WHOLE_NUMBER_TEXT = r"\A *[+-]?[0-9]+(\.0+)? *\z"
DECIMAL_TEXT = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def integer_or_null(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null if it is malformed or overflows ``data_type``."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(data_type))


def whole_number_or_null(text: Column, data_type: str = "int") -> Column:
    """Like :func:`integer_or_null`, but also parse ``2.0`` as 2."""
    return F.when(
        text.rlike(WHOLE_NUMBER_TEXT),
        F.substring_index(text, ".", 1).try_cast(data_type),
    )


def strict_rank(text: Column) -> Column:
    """Parse an integer rank, returning 0 for any other value, including ``2.0``."""
    return F.coalesce(integer_or_null(text, "int"), F.lit(0))


def cleaned_rank(text: Column) -> Column:
    """Parse a rank that may be formatted as a float (``2`` or ``2.0``), returning 0 if it is invalid or null."""
    return F.coalesce(whole_number_or_null(text), F.lit(0))


def start_year(season: Column) -> Column:
    """Extract the start year of a season such as ``1997-98``, or null if it does not start with four digits."""
    return F.when(
        season.rlike(r"\A[0-9]{4}"), F.substring(season, 1, 4).try_cast("int")
    )
