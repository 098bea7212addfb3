"""Classify URLs with explicit rules, falling back to a per-host tree of path templates.

The trees for all hosts are built together, one level per pass. At each node, rare segments become
the wildcard `*`, and frequent ones whose labels do not differ significantly merge into one branch
such as `{de+2}` (`de` plus two others). A template is blocked if nearly all of its labelled pages
are bad. No Python runs on the executors.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from tagcrate.llm.shuffles import with_group_aggregates
from tagcrate.plans.joins import lookup_join
from tagcrate.plans.staging import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

# Keywords that flag a URL as gambling, adult, drug or advertising spam.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_MARKUP = r"(?is)<(script|style)\b.*?(</\1>|\z)|<[^<>]*>|&\w{1,8};|\s+"
_MAX_SYMBOL_SHARE = 0.2

# Branches that differ from their siblings are merged if their bad-page rates share a bucket.
_BANDS = 4


class Rule(NamedTuple):
    """An allow or block rule for paths starting with `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring path templates.

    A segment with fewer than `min_pages` pages under its parent becomes a wildcard, and everything
    after `levels` segments collapses to `**`. Branches within `max_z` standard errors of their
    siblings' bad-page rate are merged. A template's *purity* is its bad-page rate, smoothed with
    `smoothing` pseudo-counts at the host's rate, which is itself smoothed towards `prior`.
    Templates with a purity of at least `reject_from` are blocked.
    """

    min_pages: int = 5
    levels: int = 12
    max_z: float = 2.58
    smoothing: float = 4.0
    prior: float = 0.1
    reject_from: float = 0.8


def is_likely_spam(url: Column, html: Column) -> Column:
    """Return a weak label: true if the URL has a spam keyword or the page has a high symbol ratio.

    The label is null if the URL has no spam keyword and the page has no visible text.
    """
    has_spam_word = url.rlike(rf"(?i)\b({'|'.join(SPAM_WORDS)})\b")
    visible_text = regexp_replace(html, _MARKUP, "")
    symbols = regexp_replace(visible_text, r"[\p{L}\p{M}\p{N}]+", "")
    is_symbol_heavy = (
        try_divide(length(symbols), length(visible_text)) > _MAX_SYMBOL_SHARE
    )
    return is_symbol_heavy | has_spam_word


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    is_bad: Column,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each page (`page_id`, `url`) by its longest matching rule, or else its template.

    Templates are trained on the rule verdicts and, where no rule matches, on the `is_bad` label,
    which is null for unlabelled pages. Returns `page_id`, `host`, `path`, `rule`, `verdict`,
    `template` and `purity` for each input row, including duplicates.

    A URL that is null or has no `://` gets an empty host and path. Ties in rule length go to the
    first rule. Hosts without labels are allowed. Ids may be null or duplicated, and URLs may be of
    any length. Empty input returns an empty result.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH, n), lit("")) for n in (1, 2)
    )
    url_parts = pages.select(
        "page_id",
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        is_bad.alias("is_bad"),
    )
    parsed = materialize(
        url_parts.withColumns(
            {"rule": _longest_matching_rule(rules), "shape": _path_shape()}
        )
    )

    label = coalesce(col("rule.verdict") == BLOCK, "is_bad")
    shapes = parsed.groupBy("host", "shape").agg(
        count("*").alias("pages"),
        count(label).alias("labelled"),
        count_if(label).alias("bad"),
    )
    templates = _with_purity(_assign_templates(shapes, settings), settings)
    template_verdict = when(col("purity") >= settings.reject_from, BLOCK).otherwise(
        ALLOW
    )
    return lookup_join(parsed, templates, ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest rule matching columns `host` and `path`."""
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name string, verdict string>")
    )


def _path_shape() -> Column:
    """Split `path` into segments, replacing hexadecimal ids and numbers with placeholders."""
    masked_path = regexp_replace(
        _ascii_lower(col("path")), r"[0-9a-f][0-9a-f-]{15,}", "{id}"
    )
    return array_remove(split(regexp_replace(masked_path, r"[0-9]+", "{n}"), "/"), "")


def _assign_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add the final `template` to each aggregated (`host`, `shape`) row."""
    initial = shapes.withColumn("template", lit(""))
    state, metrics = materialize_with_metrics(initial, depth=F.max(size("shape")))
    completed = []
    for level in range(min(metrics["depth"] or 0, settings.levels)):
        completed.append(state.where(size("shape") == level))
        active = state.where(size("shape") > level).withColumn(
            "segment", get("shape", level)
        )
        joined = lookup_join(
            active, _branches(active, settings), ["host", "template", "segment"]
        )
        extended = joined.withColumn("template", concat_ws("/", "template", "branch"))
        state = materialize(extended.select(*initial.columns))
    suffix = when(size("shape") > settings.levels, "/**").when(size("shape") == 0, "/")
    combined = reduce(DataFrame.unionByName, completed, state)
    return combined.withColumn("template", concat_ws("", "template", suffix))


def _branches(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each `segment` to a `branch` under its parent `template`."""
    parent_key = ["host", "template"]
    counts = (F.sum(name).alias(name) for name in ("pages", "labelled", "bad"))
    children = materialize(shapes.groupBy(*parent_key, "segment").agg(*counts))
    is_rare = col("pages") < settings.min_pages

    bad = col("bad")
    labelled = col("labelled")
    base_rate = col("usual")
    with_base_rate = with_group_aggregates(
        children.where(~is_rare),
        parent_key,
        "segment",
        usual=try_divide(F.sum(bad), F.sum(labelled)),
    )
    is_outlier = (
        bad - labelled * base_rate
    ) ** 2 > settings.max_z**2 * labelled * base_rate * (1 - base_rate)
    merge_key = (
        # Segments without labels stay separate, since there is no evidence for merging them.
        when(labelled == 0, concat(lit("only "), "segment"))
        .when(is_outlier, format_string("band %.0f", F.round(_BANDS * bad / labelled)))
        .otherwise("usual")
    )
    merged = with_group_aggregates(
        materialize(
            with_base_rate.select(*parent_key, "segment", merge_key.alias("kind"))
        ),
        [*parent_key, "kind"],
        "segment",
        first=F.min("segment"),
        others=count("*") - 1,
    )
    name = when(col("others") > 0, format_string("{%s+%d}", "first", "others"))
    branches = merged.select(
        *parent_key, "segment", coalesce(name, "segment").alias("branch")
    )
    return branches.union(
        children.where(is_rare).select(*parent_key, "segment", lit("*"))
    )


def _with_purity(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the `template` and its smoothed `purity` for each `host` and `shape`."""

    def smooth_rate(bad: Column, labelled: Column, prior: Column) -> Column:
        return (bad + settings.smoothing * prior) / (labelled + settings.smoothing)

    counts = F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled")
    templates = with_group_aggregates(
        materialize(shapes.groupBy("host", "template").agg(*counts)),
        ["host"],
        "template",
        host_purity=smooth_rate(F.sum("bad"), F.sum("labelled"), lit(settings.prior)),
    )
    purity = smooth_rate(col("bad"), col("labelled"), col("host_purity")).alias(
        "purity"
    )
    return lookup_join(
        shapes.select("host", "shape", "template"),
        templates.select("host", "template", purity),
        ["host", "template"],
    )
