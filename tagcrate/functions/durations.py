"""Column expressions for durations, which are stored in milliseconds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    concat,
    format_string,
    lit,
    lpad,
    when,
)

from tagcrate.functions.values import add_known, is_finite

_BIGINT_LIMIT = 2.0**63


def time_text(ms: Column) -> Column:
    """Format a duration as `minutes:seconds`, each truncated toward zero and padded to width two.

    Minutes do not roll over into hours, and a null duration is formatted as `null:null`.
    """
    minutes = call_function("div", ms, lit(60_000))
    seconds = call_function("div", ms, lit(1_000)) % 60
    formatted = concat(_pad_two_digits(minutes), lit(":"), _pad_two_digits(seconds))
    return coalesce(formatted, lit("null:null"))


def _pad_two_digits(number: Column) -> Column:
    digits = number.cast("string")
    return when(number.between(0, 9), lpad(digits, 2, "0")).otherwise(digits)


def seconds_to_ms(seconds: Column) -> Column:
    """Convert to milliseconds, truncating toward zero; null if non-finite or on bigint overflow."""
    ms = seconds * 1_000
    return when((ms >= -_BIGINT_LIMIT) & (ms < _BIGINT_LIMIT), ms).cast("bigint")


def seconds_to_ms_text(seconds: Column) -> Column:
    """Convert like `seconds_to_ms`, but to a string, to support values that overflow a bigint."""
    ms = seconds * 1_000
    overflow_text = when(is_finite(ms), format_string("%.0f", ms))
    return coalesce(seconds_to_ms(seconds).cast("string"), overflow_text)


def sum_lengths(lengths: Column | str) -> Column:
    """Sum the non-null durations in an array, returning null if there are none."""
    return aggregate(lengths, lit(None).cast("bigint"), add_known)
