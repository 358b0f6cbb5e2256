"""Per-host URL template trees, which generalize normalized paths (shapes) as long as their labels agree.

The tree is built level by level from aggregations over distinct shapes, so a host is never collected into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    format_string,
    lit,
    regexp_replace,
    size,
    sqrt,
    try_divide,
    when,
)

from shelfwise.llm.expressions import split_non_empty
from shelfwise.llm.staging import stage
from shelfwise.operators.lookup import salted_join_with_counts

WILDCARD = "*"
# UUIDs and long hexadecimal strings.
IDENTIFIER_PATTERN = r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|(?=[0-9]*[a-f])[0-9a-f]{16,})\b"
# From this depth on, each iteration doubles the depth, so very long paths need few iterations.
DOUBLING_DEPTH = 16
TOTAL_COLUMNS = ("count", "urls", "labelled", "bad")


@dataclass(frozen=True)
class TemplateTreeSettings:
    """Thresholds for replacing segments with wildcards, merging branches and rejecting templates."""

    # A segment that appears in fewer URLs under its parent becomes a wildcard.
    min_urls: int = 5
    # Beyond this depth, only nodes with enough labels that disagree are expanded, with no depth limit.
    # Other paths end in ``**``.
    full_depth: int = 6
    # Minimum number of labels required to merge a branch or reject a template.
    min_labels: int = 5
    # Siblings are merged if their bad-page rates fall in the same band of this width on the arcsine scale (Cohen's h)
    # and are within ``max_z`` standard errors of their pooled rate.
    band_width: float = 0.8
    max_z: float = 3.0
    # Pseudo-count for smoothing a template's bad-page rate toward the global rate.
    prior_pages: float = 4.0
    max_purity: float = 0.8


def normalize_path(path: Column) -> Column:
    """Replace identifiers with ``<id>`` and numbers with ``<n>``, and drop empty segments."""
    masked = regexp_replace(
        regexp_replace(path, IDENTIFIER_PATTERN, "<id>"), r"\d+", "<n>"
    )
    return concat_ws("/", split_non_empty(masked, "/"))


def learn_templates(
    urls: DataFrame, settings: TemplateTreeSettings = TemplateTreeSettings()
) -> DataFrame:
    """Learn a template for each ``host`` and ``shape``, using the ``bad`` label column (null if unknown).

    Returns ``host``, ``shape``, ``urls`` (the shape's URL count), ``template``, ``purity`` (the template's smoothed
    bad-page rate) and ``rejected``. Merged branches are formatted as ``{first..last}``.
    """
    count_exprs = [
        count("*").alias("urls"),
        count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    ]
    root_columns = {"count": lit(1), "template": lit(""), "level": lit(0)}
    shapes = stage(
        urls.groupBy("host", "shape").agg(*count_exprs).withColumns(root_columns)
    )
    segments = split_non_empty(col("shape"), "/")
    level = 0
    max_depth, n_bad, n_labelled = shapes.agg(
        F.max(size(segments)), F.sum("bad"), F.sum("labelled")
    ).first()
    while level < (max_depth or 0):
        is_active = (col("level") == level) & (size(segments) > level)
        active = shapes.filter(is_active)
        finished = shapes.filter(~is_active)
        if level >= settings.full_depth:
            active = _filter_unresolved_shapes(active, settings)
            if active.isEmpty():
                break
            finished = shapes.join(active, ["host", "shape"], "left_anti")
        step = 1 if level < DOUBLING_DEPTH else level
        segment = concat_ws("/", F.slice(segments, level + 1, step))
        level = level + step
        active = _extend_templates(
            active.withColumns({"segment": segment, "level": lit(level)}), settings
        )
        shapes = stage(finished.unionByName(active.select(*shapes.columns)))

    suffix = (
        when(size(segments) > col("level"), "/**")
        .when(col("shape") == "", "/")
        .otherwise("")
    )
    shapes = shapes.withColumn("template", concat("template", suffix))
    prior = n_bad / n_labelled if n_labelled else 0.0
    purity = (col("bad") + settings.prior_pages * prior) / (
        col("labelled") + settings.prior_pages
    )
    is_rejected = (col("labelled") >= settings.min_labels) & (
        purity >= settings.max_purity
    )
    templates = stage(
        _aggregate_totals(shapes, "host", "template").withColumns(
            {"purity": purity, "rejected": is_rejected}
        )
    )
    shape_templates = shapes.select("host", "shape", "urls", "template")
    return salted_join_with_counts(
        shape_templates,
        templates.drop(*TOTAL_COLUMNS),
        ["host", "template"],
        "shape",
        templates,
    )


def _filter_unresolved_shapes(
    shapes: DataFrame, settings: TemplateTreeSettings
) -> DataFrame:
    """Keep shapes whose node has multiple shapes, at least ``min_labels`` labels, and both good and bad pages."""
    has_mixed_labels = (
        (col("labelled") >= settings.min_labels)
        & (col("bad") > 0)
        & (col("bad") < col("labelled"))
    )
    nodes = _aggregate_totals(shapes, "host", "template").filter(
        has_mixed_labels & (col("count") > 1)
    )
    return stage(
        salted_join_with_counts(
            shapes, nodes.drop(*TOTAL_COLUMNS), ["host", "template"], "shape", nodes
        )
    )


def _aggregate_totals(df: DataFrame, *keys: str | Column) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in TOTAL_COLUMNS])


def _extend_templates(shapes: DataFrame, settings: TemplateTreeSettings) -> DataFrame:
    """Append the branch name for each shape's next ``segment`` to its ``template``."""
    node_keys = ["host", "template"]
    child_keys = ["host", "template", "segment"]
    branch = (
        when(col("urls") >= settings.min_urls, col("segment"))
        .otherwise(WILDCARD)
        .alias("segment")
    )
    branch_names = stage(
        _merge_similar_branches(
            stage(
                _aggregate_totals(
                    _aggregate_totals(shapes, *child_keys), *node_keys, branch
                )
            ),
            settings,
        )
    )

    literals = branch_names.filter(col("segment") != WILDCARD)
    wildcards = branch_names.filter(col("segment") == WILDCARD).withColumnRenamed(
        "name", "otherwise"
    )
    joined = salted_join_with_counts(
        shapes,
        literals.select(*child_keys, "name"),
        child_keys,
        "shape",
        literals,
        "left",
    )
    node_counts = branch_names.groupBy(*node_keys).agg(F.sum("count").alias("count"))
    joined = salted_join_with_counts(
        joined,
        wildcards.select(*node_keys, "otherwise"),
        node_keys,
        "shape",
        node_counts,
        "left",
    )
    return joined.withColumn(
        "template", concat("template", lit("/"), coalesce("name", "otherwise"))
    )


def _merge_similar_branches(
    branches: DataFrame, settings: TemplateTreeSettings
) -> DataFrame:
    """Assign each branch a ``name``, shared by siblings with statistically similar bad-page rates."""
    bad_rate = col("bad") / col("labelled")
    band = when(
        col("labelled") >= max(settings.min_labels, 1),
        floor(2 * asin(sqrt(bad_rate)) / settings.band_width),
    )
    banded = branches.withColumn("band", coalesce(band, lit(-1)))
    band_keys = ["host", "template", "band"]
    band_stats = banded.groupBy(*band_keys).agg(
        count("*").alias("count"),
        try_divide(F.sum("bad"), F.sum("labelled")).alias("pooled"),
        format_string("{%s..%s}", F.min("segment"), F.max("segment")).alias("merged"),
    )
    pooled_rate = col("pooled")
    is_similar = F.abs(bad_rate - pooled_rate) <= settings.max_z * sqrt(
        pooled_rate * (1 - pooled_rate) / col("labelled")
    )
    name = when((col("band") < 0) | (col("siblings") == 1), col("segment")).when(
        is_similar, col("merged")
    )
    joined = salted_join_with_counts(
        banded,
        band_stats.withColumnRenamed("count", "siblings"),
        band_keys,
        "segment",
        band_stats,
    )
    return joined.select(
        "host",
        "template",
        "segment",
        "count",
        name.otherwise(col("segment")).alias("name"),
    )
