"""URL filter that applies explicit allow and block rules, then blocks path templates with a high bad-page rate."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    translate,
    when,
)

from shelfwise.llm.expressions import let, text_or_empty, split_on_whitespace
from shelfwise.llm.staging import stage
from shelfwise.llm.text_statistics import count_repeated_words, is_short_or_repetitive
from shelfwise.llm.url_templates import (
    TemplateTreeSettings,
    learn_templates,
    normalize_path,
)
from shelfwise.operators.lookup import salted_join_with_counts

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches scripts, styles and comments with their content, and all other tags. Unclosed markup matches to the page end.
MARKUP_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^>]*+>?)"
)


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    tree: TemplateTreeSettings = TemplateTreeSettings(),
) -> DataFrame:
    """Classify each (``page_id``, ``url``) row as allowed or blocked. ``is_bad`` is the label, null if unknown.

    Returns ``page_id``, ``host`` (ASCII-lowercased), ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.
    The longest matching rule sets the verdict (ties go to the first listed) and overrides the page's label.
    If no rule matches, a page is blocked if its template is rejected. A URL that is null or lacks ``://`` has an empty
    host and path, and all such pages share one template. Long URLs are not truncated. Duplicate rows are each
    classified and counted.
    """
    url = text_or_empty("url")
    host = translate(
        regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = regexp_extract(url, HOST_AND_PATH_PATTERN, 2)

    def label_url(url_parts: Column) -> Column:
        def apply_rule(rule: Column) -> Column:
            label = coalesce(rule["verdict"] == "block", is_bad)
            return struct(
                url_parts[0],
                url_parts[1],
                normalize_path(url_parts[1]),
                rule["name"],
                rule["verdict"],
                label,
            )

        return let(_match_longest_rule(url_parts[0], url_parts[1], rules), apply_rule)

    urls = pages.select("page_id", inline(array(let(array(host, path), label_url))))
    urls = stage(urls.toDF("page_id", "host", "path", "shape", "rule", "ruled", "bad"))
    templates = stage(learn_templates(urls, tree)).withColumnRenamed("urls", "count")
    verdict = coalesce(
        "ruled", when(col("rejected"), "block").otherwise("allow")
    ).alias("verdict")
    joined = salted_join_with_counts(
        urls, templates, ["host", "shape"], "page_id", templates
    )
    return joined.select(
        "page_id", "host", "path", "rule", verdict, "template", "purity"
    )


def is_thin_or_repetitive(html: Column) -> Column:
    """Check whether a page's visible text is very short or repetitive, as a heuristic label. Null for null input."""
    words = split_on_whitespace(regexp_replace(html, MARKUP_PATTERN, " "))
    return when(
        html.isNotNull(),
        let(
            words,
            lambda tokens: is_short_or_repetitive(
                size(tokens), count_repeated_words(tokens)
            ),
        ),
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<name:string,verdict:string>"))
