"""Allow or block URLs with explicit rules and learned path templates, using only DataFrame operations.

The paths of each host form a prefix tree. Numbers and ids in a segment are first replaced with wildcards. The tree is
then traversed from the root: rare segments under a high-fan-out parent also become a wildcard, and siblings whose labels
do not differ significantly are merged, so that their subtrees pool their label counts. A path through the final tree is
a *template*.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.lookups import join_lookup
from tillbook.storage.scratch import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = (
    r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)\b"
)
_COUNT_COLUMNS = ("urls", "labelled", "unwanted")
_PARENT_COLUMNS = ["host", "template"]
# Branches that differ significantly from their siblings are merged if their unwanted rates round to the same bucket.
_SHARE_STEPS = 4
_VARIABLE, _ORDINARY = -2, -1


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as results show it, such as ``example.com/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for template learning.

    A segment with fewer than ``min_urls`` URLs becomes a wildcard if its parent has at least ``min_fan_out`` children.
    A branch differs significantly if its unwanted rate is at least ``min_z`` standard errors from that of its siblings.
    Template rates are smoothed toward the host's rate with ``prior_labels`` pseudo-counts, and host rates are likewise
    smoothed toward the global rate.
    """

    min_urls: int = 3
    min_fan_out: int = 8
    min_z: float = 2.58
    prior_labels: float = 4.0


def learn_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn path templates from all rows of ``url`` and ``unwanted``, a boolean that is null for unlabelled URLs.

    Returns one row per ``host`` and path ``shape``, with its ``template`` and that template's ``purity``: the smoothed
    fraction of its labelled URLs that are unwanted. Purity is 0 if the input has no labels. Duplicate rows are counted.
    """
    count_aggs = (
        F.count("*").alias("urls"),
        F.count("label").alias("labelled"),
        F.count_if("label").alias("unwanted"),
    )
    parsed = _parse_urls(urls.select("url", F.col("unwanted").alias("label")))
    initial_cols = {
        "template": F.lit(""),
        "rest": F.array_remove(F.split("shape", "/+"), ""),
    }
    shapes = _materialize_with_parent_key(
        parsed.groupBy("host", "shape").agg(*count_aggs).withColumns(initial_cols)
    )
    (global_rate,) = shapes.agg(
        F.try_divide(F.sum("unwanted"), F.sum("labelled"))
    ).first()
    has_segments = F.size("rest") > 0
    completed_dfs = []
    while not shapes.filter(has_segments).isEmpty():
        completed_dfs.append(shapes.filter(~has_segments))
        shapes = _advance_to_next_fork(shapes.filter(has_segments), settings)
    shapes = reduce(DataFrame.unionByName, completed_dfs, shapes)

    def smoothed_rate(prior: Column) -> Column:
        return (F.sum("unwanted") + settings.prior_labels * prior) / (
            F.sum("labelled") + settings.prior_labels
        )

    host_rates = shapes.groupBy("host").agg(
        smoothed_rate(F.lit(global_rate or 0.0)).alias("host_share")
    )
    template_purity = (
        join_lookup(shapes, host_rates, "host")
        .groupBy(*_PARENT_COLUMNS)
        .agg(smoothed_rate(F.max("host_share")).alias("purity"))
    )
    template = F.when(F.col("template") == "", "/").otherwise(F.col("template"))
    return join_lookup(shapes, template_purity, _PARENT_COLUMNS).select(
        "host", "shape", template.alias("template"), "purity"
    )


def classify_urls(
    pages: DataFrame,
    templates: DataFrame,
    rules: Sequence[UrlRule] = (),
    block_purity: float = 0.7,
) -> DataFrame:
    """Assign a ``verdict`` of ``allow`` or ``block`` to each row of ``page_id`` and ``url``.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``. The longest matching
    rule takes precedence, with ties going to the first. If no rule matches, a URL is blocked when its template from
    :func:`learn_templates` has a purity of at least ``block_purity``; unseen shapes are allowed.

    A URL that is null or lacks ``://`` has an empty host and path. Long URLs are not truncated. Null ids and duplicate
    rows are preserved.
    """
    matched_rule = F.lit(None).cast("struct<name: string, verdict: string>")
    for candidate in sorted(reversed(rules), key=lambda rule: len(rule.name)):
        host_matches = (F.col("host") == candidate.host) | F.col("host").endswith(
            f".{candidate.host}"
        )
        rule_struct = F.struct(
            F.lit(candidate.name).alias("name"),
            F.lit(candidate.verdict).alias("verdict"),
        )
        matched_rule = F.when(
            host_matches & F.col("path").startswith(candidate.path), rule_struct
        ).otherwise(matched_rule)

    template_verdict = F.when(F.col("purity") >= block_purity, "block").otherwise(
        "allow"
    )
    verdict = F.coalesce(matched_rule["verdict"], template_verdict).alias("verdict")
    joined_df = join_lookup(
        _parse_urls(pages.select("page_id", "url")),
        templates,
        ["host", "shape"],
        "left",
    )
    return joined_df.select(
        "page_id",
        "host",
        "path",
        matched_rule["name"].alias("rule"),
        verdict,
        "template",
        "purity",
    )


def _parse_urls(df: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and ``shape``, which is the path with ids and numbers replaced by wildcards."""
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    shape = F.regexp_replace(
        F.regexp_replace(F.btrim("path", F.lit("/")), _IDENTIFIER_PATTERN, "{id}"),
        "[0-9]+",
        "{n}",
    )
    lower_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return df.withColumns({"host": lower_host, "path": path}).withColumn("shape", shape)


def _materialize_with_parent_key(shapes: DataFrame) -> DataFrame:
    """Materialize with ``parent``, a hash of host and template that avoids repeating a long path for each segment."""
    return materialize(
        shapes.withColumn("parent", F.unhex(F.sha2(F.concat(*_PARENT_COLUMNS), 256)))
    )


def _advance_to_next_fork(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Move segments from ``rest`` to ``template`` up to the next fork, replacing each with its merged branch name.

    Paths keep a common parent as long as all siblings merge. All levels down to the first with multiple merge keys can
    therefore be evaluated together, and a deep path needs one iteration per fork rather than per segment.
    """
    level_keys = ["parent", "level"]
    branch_keys = [*level_keys, "segment"]
    segments = shapes.select(
        "parent", *_COUNT_COLUMNS, F.posexplode("rest").alias("level", "segment")
    )
    branches = segments.groupBy(*branch_keys).agg(
        *(F.sum(col_name).alias(col_name) for col_name in _COUNT_COLUMNS)
    )
    level_totals = branches.groupBy(*level_keys).agg(
        F.count("*").alias("children"),
        F.sum("labelled").alias("all_labelled"),
        F.sum("unwanted").alias("all_unwanted"),
    )
    keyed_branches = materialize(
        join_lookup(branches, level_totals, level_keys).select(
            *branch_keys, _branch_merge_key(settings).alias("kind")
        )
    )

    merged_name = (
        F.when(F.col("kind") == _VARIABLE, "*")
        .when(F.count("*") == 1, F.min("segment"))
        .otherwise(F.format_string("(%s+%d)", F.min("segment"), F.count("*") - 1))
    )
    merged = keyed_branches.groupBy(*level_keys, "kind").agg(merged_name.alias("name"))
    branch_names = join_lookup(keyed_branches, merged, [*level_keys, "kind"]).drop(
        "kind"
    )
    levels = merged.groupBy(*level_keys).agg(
        (F.count("*") > 1).alias("forks"), F.min("name").alias("name")
    )
    next_forks = levels.groupBy("parent").agg(
        F.coalesce(F.min(F.when(F.col("forks"), F.col("level"))), F.max("level")).alias(
            "level"
        ),
        F.sort_array(F.collect_list(F.struct("level", "name")))["name"].alias("stem"),
    )
    shapes_at_fork = join_lookup(shapes, next_forks, "parent").withColumn(
        "segment", F.get("rest", "level")
    )
    updated_cols = {
        "template": F.concat_ws(
            "/",
            "template",
            F.slice("stem", 1, F.least("level", F.size("rest"))),
            "name",
        ),
        "rest": F.slice("rest", F.col("level") + 2, F.size("rest")),
    }
    return _materialize_with_parent_key(
        join_lookup(shapes_at_fork, branch_names, branch_keys, "left")
        .withColumns(updated_cols)
        .select(shapes.columns)
    )


def _branch_merge_key(settings: TreeSettings) -> Column:
    """Return the key on which siblings are merged, using a two-proportion z-test of each branch against the rest."""
    rate = F.try_divide("unwanted", "labelled")
    sibling_labels = F.col("all_labelled") - F.col("labelled")
    sibling_rate = F.try_divide(
        F.col("all_unwanted") - F.col("unwanted"), sibling_labels
    )
    pooled_rate = F.try_divide("all_unwanted", "all_labelled")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (F.try_divide(F.lit(1), "labelled") + F.try_divide(F.lit(1), sibling_labels))
    )
    is_significant = (
        F.try_divide(F.abs(rate - sibling_rate), F.sqrt(variance)) >= settings.min_z
    )
    is_variable = (F.col("children") >= settings.min_fan_out) & (
        F.col("urls") < settings.min_urls
    )
    rate_bucket = F.round(rate * _SHARE_STEPS).cast("int")
    return (
        F.when(is_variable, _VARIABLE)
        .when(is_significant, rate_bucket)
        .otherwise(_ORDINARY)
    )
