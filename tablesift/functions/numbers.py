"""Number formatting that rounds the way the audit reports print numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIB = 1048576.0


def two_decimals_text(x: Column) -> Column:
    """Format a double with two decimals, rounding its exact binary value
    half-to-even (no grouping separators)."""
    return F.call_function("format_number", x.cast("double"), F.lit("0.00"))


def percent_text(part: Column, total: Column) -> Column:
    """`part / total * 100` as a double, two decimals, then '%'.

    Null when the total is zero or null (ANSI-safe division)."""
    ratio = F.try_divide(part.cast("double"), total.cast("double")) * F.lit(100.0)
    return F.concat(two_decimals_text(ratio), F.lit("%"))


def round2(x: Column) -> Column:
    """Round a double to two decimals by correct rounding of its value."""
    return two_decimals_text(x).cast("double")


def mib(bytes_: Column) -> Column:
    """Bytes to MiB, rounded to two decimals."""
    return round2(bytes_.cast("double") / F.lit(MIB))
