"""General-purpose column expressions with no built-in Spark equivalent."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, from_json, lit, pmod


def array_literal(values: list, sql_type: str) -> Column:
    """Build an array literal, sending the list to the JVM in one call regardless of its length."""
    return from_json(lit(json.dumps(values)), sql_type)


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. Returns false for null, NaN and infinities."""
    return coalesce(F.abs(number) < float("inf"), lit(False))


def add_known(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls like SQL `sum`. The result is null only if both are null."""
    return coalesce(left + right, left, right)


def round_down(number: Column, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of `step`."""
    return number - pmod(number, lit(step))
