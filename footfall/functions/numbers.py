"""Number parsing and formatting. Parsing never raises, with or without ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validate before casting: Spark accepts input that the feed's grammar doesn't ("1d", "inf", tabs).
_INTEGER_PATTERN = r"[+-]?\d++"
_NUMBER_PATTERN = r"[+-]?(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|Infinity)"


def read_integer(text: Column, padded: bool = False) -> Column:
    """Parse a signed 32-bit integer, allowing surrounding spaces if `padded`; null if invalid."""
    padding = " *" if padded else ""
    return F.when(
        text.rlike(rf"\A{padding}{_INTEGER_PATTERN}{padding}\z"), text.try_cast("int")
    )


def is_number(text: Column) -> Column:
    """Check for a decimal with optional fraction and exponent, NaN or Infinity.

    Leading and trailing spaces are allowed.
    """
    return text.rlike(rf"\A *+{_NUMBER_PATTERN} *+\z")


def read_number(text: Column) -> Column:
    return F.when(is_number(text), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    # Spark orders NaN above infinity.
    return F.abs(number) < float("inf")


def format_fixed_point(number: Column, scale: int) -> Column:
    """Format with exactly `scale` decimal places and no exponent; null if not finite.

    Ties round away from zero (HALF_UP).
    """
    decimal_text = number.try_cast(f"decimal(18, {scale})").cast("string")
    return F.when(
        is_finite(number),
        F.coalesce(decimal_text, F.format_string(f"%.{scale}f", number)),
    )


def shortest_text(number: Column) -> Column:
    """Format a double as its shortest round-trip string: `12.5`, `0.0`, `4.2E-4`, `1.0E7`.

    Before Java 19 the JVM prints extra digits for some numbers in scientific notation (2.0E23
    becomes 1.9999999999999998E23), so those are retried with 15, 16 and 17 significant digits.
    """
    default_text = number.cast("string")
    candidates = [
        F.format_string(f"%.{decimals}E", number) for decimals in (14, 15, 16)
    ]
    shortest = F.coalesce(
        *[F.when(text.cast("double") == number, text) for text in candidates]
    )
    normalized = F.regexp_replace(shortest, r"(\.\d+?)0*E\+?(-?)0*(\d)", "$1E$2$3")
    return F.when(
        default_text.contains("E") & (F.length(default_text) > 17), normalized
    ).otherwise(default_text)


def lexicographic_sort_key(integer: Column) -> Column:
    """Return a numeric key that sorts 32-bit integers lexicographically: -1, -2, 1, 10, 9.

    Unlike a string key, it lets Spark compute min/max with hash rather than sort aggregation.
    """
    digits = F.abs(integer.cast("long")).cast("string")
    left_aligned = F.rpad(digits, 10, "0").cast("long") * 16 + F.length(digits)
    return F.when(integer < 0, left_aligned - 2**40).otherwise(left_aligned)
