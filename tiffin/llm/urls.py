"""URL classification by rules and path templates learned from labels, in native Spark expressions.

Each host's paths form a tree. Variable segments become wildcards, and sibling branches whose labels
do not differ significantly are merged to pool their label counts. A template is blocked, including
its unlabelled pages, if its smoothed bad-page rate is high.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    lower,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from tiffin.functions.binding import bind_once
from tiffin.operators.joins import lookup
from tiffin.storage.folders import materialize

WILDCARD = "*"

# Words that are typical of gambling, pill, adult and link-farm sites.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Matches a run of digits, or a long hexadecimal id containing at least one digit.
_VARIABLE_PATTERN = r"(?i)\b(?=[a-f-]{0,63}\d)[0-9a-f-]{16,64}\b|\d+"
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"
)


class UrlRule(NamedTuple):
    """An allow or block rule for the prefix ``path`` on ``host`` and all its subdomains."""

    host: str
    path: str
    verdict: Literal["allow", "block"]


@dataclass(frozen=True)
class TemplatePolicy:
    """Parameters for learning and classifying path templates.

    A segment becomes a wildcard if fewer than ``min_pages`` of a host's pages have it at that depth.
    A branch is not merged if its bad-page rate differs from its siblings' by more than ``min_z``
    standard errors. A template's rate is smoothed towards its host's rate with a pseudocount of
    ``smoothing``, and the host's rate likewise towards the global rate. The template is blocked if
    its smoothed rate is at least ``min_purity``.
    """

    min_pages: int = 3
    min_z: float = 2.58
    smoothing: float = 4.0
    min_purity: float = 0.7


def parse_host_and_path(url: Column | str) -> list[Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty without ``://``."""
    host, path = (
        coalesce(regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [lowercase_host.alias("host"), path.alias("path")]


def find_matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``, or null. Block rules win ties."""
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict == "allow", r)
    )
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    )
    return coalesce(*matches, lit(None).cast("struct<name string, verdict string>"))


def looks_like_junk(
    html: Column | str, min_words: int = 50, spam_words: Sequence[str] = SPAM_WORDS
) -> Column:
    """Flag pages with too few visible words or a spam word. Null if the page was not fetched.

    This weak label is too noisy for a single page, but a template whose pages are nearly all
    flagged is junk.
    """
    visible_text = lower(regexp_replace(html, _MARKUP_PATTERN, " "))
    spam_array = array(*map(lit, spam_words)).cast("array<string>")
    return bind_once(
        regexp_extract_all(visible_text, lit(r"[\p{L}\p{N}]+"), 0),
        lambda words: (array_size(words) < min_words)
        | arrays_overlap(words, spam_array),
    )


def _sum_columns(*names: str, prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in names]


def _concat_segments(
    segments: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    """Concatenate each path's ``segment`` values in ``depth`` order into ``output_column``."""
    sorted_segments = sort_array(collect_list(struct("depth", "segment"))).segment
    grouped = segments.groupBy("host", id_column, "labelled", "bad")
    return grouped.agg(array_join(sorted_segments, "/").alias(output_column))


def _explode_segments(paths: DataFrame, path_column: str) -> DataFrame:
    return paths.select(
        "*", posexplode(split(path_column, "/")).alias("depth", "segment")
    )


def _wildcard_rare_segments(shapes: DataFrame, policy: TemplatePolicy) -> DataFrame:
    """Derive a ``branch`` from each ``shape`` by replacing its rare segments with wildcards."""
    segments = _explode_segments(shapes, "shape").drop("shape")
    segment_key = ["host", "depth", "segment"]
    support = segments.groupBy(*segment_key).agg(F.sum("pages").alias("support"))
    is_literal = (col("support") >= policy.min_pages) | (col("segment") == "")
    segment = when(is_literal, col("segment")).otherwise(WILDCARD)
    segments = lookup(segments, support, segment_key).withColumn("segment", segment)
    return _concat_segments(segments, "shape_id", "branch")


def _merge_similar_branches(branches: DataFrame, policy: TemplatePolicy) -> DataFrame:
    """Derive each branch's ``template`` by wildcarding statistically similar sibling segments."""
    segments = _explode_segments(branches, "branch")
    parent_hash = xxhash64("host", "depth", expr("substring_index(branch, '/', depth)"))
    segments = segments.withColumn("parent", parent_hash).drop("branch")
    nodes = segments.groupBy("parent", "segment").agg(*_sum_columns("labelled", "bad"))
    parents = nodes.groupBy("parent").agg(
        *_sum_columns("labelled", "bad", prefix="all_"), count("*").alias("children")
    )
    # Two-proportion z-test of a node against its siblings, squared and rearranged to avoid division.
    n, bad, all_n, all_bad = (
        col(name).cast("double")
        for name in ("labelled", "bad", "all_labelled", "all_bad")
    )
    variance = n * (all_n - n) * all_bad * (all_n - all_bad)
    is_significant = (
        all_n * (bad * all_n - n * all_bad) ** 2 > policy.min_z**2 * variance
    )
    segment_flags = lookup(nodes, parents, "parent").select(
        "parent", "segment", (is_significant | (col("children") == 1)).alias("stays")
    )
    segment = when(col("stays"), col("segment")).otherwise(WILDCARD)
    segments = lookup(segments, segment_flags, ["parent", "segment"]).withColumn(
        "segment", segment
    )
    return _concat_segments(segments, "branch_id", "template")


def _with_purity(branches: DataFrame, policy: TemplatePolicy) -> DataFrame:
    """Add ``purity``, the smoothed bad-page rate of each branch's template."""

    def smoothed_rate(prior: Column) -> Column:
        return (col("bad") + policy.smoothing * prior) / (
            col("labelled") + policy.smoothing
        )

    labelled_count, bad_count = branches.agg(*_sum_columns("labelled", "bad")).first()
    global_rate = lit((bad_count or 0) / ((labelled_count or 0) + policy.smoothing))
    hosts = branches.groupBy("host").agg(*_sum_columns("labelled", "bad"))
    templates = branches.groupBy("host", "template").agg(
        *_sum_columns("labelled", "bad")
    )
    templates = lookup(
        templates,
        hosts.select("host", smoothed_rate(global_rate).alias("prior")),
        "host",
    )
    purities = templates.select(
        "host", "template", smoothed_rate(col("prior")).alias("purity")
    )
    return lookup(branches, purities, ["host", "template"])


def _path_id(path_column: str) -> Column:
    """Hash the host and path into a compact id, to avoid copying a long path for each segment."""
    return unhex(md5(concat_ws("?", "host", path_column)))


def _learn_templates(urls: DataFrame, policy: TemplatePolicy) -> DataFrame:
    """Return the ``template`` and ``purity`` for each ``shape_id``."""
    shapes = urls.groupBy("host", "shape").agg(
        count("*").alias("pages"),
        count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    )
    generalized = _wildcard_rare_segments(
        materialize(shapes.withColumn("shape_id", _path_id("shape"))), policy
    )
    generalized = materialize(generalized.withColumn("branch_id", _path_id("branch")))
    branches = generalized.groupBy("host", "branch", "branch_id").agg(
        *_sum_columns("labelled", "bad")
    )
    scored = _with_purity(
        materialize(_merge_similar_branches(branches, policy)), policy
    )
    scored = scored.select("branch_id", "template", "purity")
    return lookup(generalized, scored, "branch_id").select(
        "shape_id", "template", "purity"
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    policy: TemplatePolicy = TemplatePolicy(),
) -> DataFrame:
    """Allow or block each ``(page_id, url)`` row. ``is_bad`` is its label, or null if unlabelled.

    Returns ``page_id``, ``host``, ``path``, the matching ``rule``, the ``verdict``, and the page's
    ``template`` and ``purity``. Rules take precedence over templates. All counts are partially
    aggregated before the shuffle, so the input may be arbitrarily skewed by host.

    A null URL, or one without ``://``, gets an empty host and path and is classified as usual. URLs
    may be of any length. Duplicate rows are each counted and returned. Without labels, only rules
    can block. Ids may be null, other columns are ignored, and empty input gives empty output.
    """
    if policy.smoothing <= 0:
        raise ValueError("Smoothing must be positive")
    parsed = pages.select(
        "page_id", *parse_host_and_path("url"), is_bad.cast("boolean").alias("is_bad")
    )
    urls = materialize(
        parsed.withColumn("shape", regexp_replace("path", _VARIABLE_PATTERN, "#"))
    )
    templates = _learn_templates(urls, policy)
    scored = lookup(
        urls.withColumn("shape_id", _path_id("shape")), templates, "shape_id"
    )
    with_rules = scored.withColumn(
        "rule", find_matching_rule(col("host"), col("path"), rules)
    )
    template_verdict = when(col("purity") >= policy.min_purity, "block").otherwise(
        "allow"
    )
    return with_rules.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )
