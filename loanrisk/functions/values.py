"""Parsers for raw loan book values. Invalid input becomes null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: str) -> Column:
    """Return false for NaN and infinite values. Spark orders NaN above infinity, so one comparison covers both."""
    return F.expr(f"abs({value}) < double('Infinity')")


def number(value: str) -> Column:
    """Cast a string or number to a finite double: ``' 36 '`` and ``'1E3'`` are valid, ``'83.7%'`` becomes null."""
    cast_expr = f"try_cast({value} AS DOUBLE)"
    # x - x = 0 holds only for finite numbers. Referencing the cast twice in the condition also triggers
    # subexpression elimination, so Spark evaluates it once and reuses it for the result.
    return F.expr(f"CASE WHEN {cast_expr} - {cast_expr} = 0 THEN {cast_expr} END")


def whole_number(text: str) -> Column:
    """Parse an optionally signed integer as a bigint. Whitespace, decimal points and 64-bit overflow give null."""
    return F.expr(
        rf"CASE WHEN {text} RLIKE r'\A[+-]?[0-9]+\z' THEN try_cast({text} AS BIGINT) END"
    )


def zip_prefix(zip_code: str) -> Column:
    """Parse the first three characters of a masked zip code as a number: ``'860xx'`` gives 860."""
    return number(
        f"substr(CASE WHEN length({zip_code}) >= 3 THEN {zip_code} END, 1, 3)"
    )


def term_months(term: str) -> Column:
    """Parse a loan term with an optional ``months`` suffix: ``' 36 months'`` gives 36."""
    return number(f"substring_index({term}, 'months', 1)")


def issue_year(month: str) -> Column:
    """Extract the year from a month string such as ``'Jan-2010'``."""
    return F.expr(
        rf"CASE WHEN {month} RLIKE r'\A[A-Za-z]{{3}}-[0-9]{{4}}\z' THEN int(right({month}, 4)) END"
    )


def token(text: str) -> Column:
    """Normalize text by removing spaces and lowercasing, so that variants match. Null becomes ``''``.

    The collation makes Spark lowercase using Unicode rules instead of the JVM's locale.
    """
    return F.expr(
        f"lower(replace(coalesce({text}, ''), ' ', '') COLLATE UNICODE) COLLATE UTF8_BINARY"
    )
