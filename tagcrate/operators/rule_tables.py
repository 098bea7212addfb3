"""Validate tags against user-defined rules stored in a table with the `check_rules` schema.

A `range` rule requires the numeric column `tag_name` to be between `min_value` and `max_value`. A
`not_null` rule requires `tag_name` to be non-null, either always or only where the column
`conditional_on` is non-null. With `anti_conditional_on` instead, it requires `tag_name` to be null
wherever that column is null.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, when

from tagcrate.operators.rules import (
    DependentRule,
    RangeRule,
    RequiredRule,
    Rule,
    RuleSet,
)
from tagcrate.schema import FLAT_COLUMNS, NUMBER_TYPES

# Rules are evaluated as expressions instead of being joined to the songs. A much larger batch
# would exceed the method size limit in Spark's code generation.
_RULES_PER_PASS = 40
_VIOLATION_SCHEMA = "rule_id bigint, filename string, value string"


def check_rule_table(flat: DataFrame, rule_table: DataFrame, folder: str) -> DataFrame:
    """Write the violations of `rule_table` to `folder` and return one summary row per rule.

    A rule that cannot be applied is reported as not `usable` instead of failing the job.
    """
    rules = _with_usable_flag(rule_table)
    paths = []
    for batch_index, rule_set in enumerate(_batch_rules(rules.where("usable"))):
        paths.append(f"{folder}/pass-{batch_index:05d}")
        batch_violations = rule_set.violations(flat, "filename")
        rule_id = col("rule").cast("bigint").alias("rule_id")
        batch_violations.select(rule_id, "filename", "value").write.parquet(paths[-1])

    all_violations = flat.sparkSession.read.schema(_VIOLATION_SCHEMA).parquet(*paths)
    totals = all_violations.groupBy("rule_id").agg(
        count("*").alias("violations"), F.min("filename").alias("first_filename")
    )
    violation_count = when(col("usable"), coalesce("violations", lit(0)))
    return rules.join(totals, "rule_id", "left").select(
        "rule_id", "usable", violation_count.alias("violations"), "first_filename"
    )


def _with_usable_flag(rule_table: DataFrame) -> DataFrame:
    """Lowercase the column names that each rule references and add a `usable` flag."""
    reference_cols = ("tag_name", "conditional_on", "anti_conditional_on")
    kind = col("rule_kind")
    tag_name = col("tag_name")
    condition_col = coalesce("conditional_on", "anti_conditional_on", "tag_name")
    is_usable = (
        when(kind == "range", tag_name.isin(*NUMBER_TYPES))
        .when(
            kind == "not_null",
            tag_name.isin(*FLAT_COLUMNS) & condition_col.isin(*FLAT_COLUMNS),
        )
        .otherwise(False)
    )
    normalized = rule_table.withColumns({name: lower(name) for name in reference_cols})
    return normalized.withColumn("usable", is_usable)


def _batch_rules(usable_rules: DataFrame) -> Iterator[RuleSet]:
    rules = map(_rule_from_row, usable_rules.toLocalIterator())
    while batch := tuple(islice(rules, _RULES_PER_PASS)):
        yield RuleSet(batch)


def _rule_from_row(row: Row) -> Rule:
    name = str(row.rule_id)
    if row.rule_kind == "range":
        return RangeRule(name, row.tag_name, row.min_value, row.max_value)
    if row.conditional_on is not None:
        return RequiredRule(name, row.tag_name, (row.conditional_on,))
    if row.anti_conditional_on is not None:
        return DependentRule(name, row.tag_name, (row.anti_conditional_on,))
    return RequiredRule(name, row.tag_name)
