"""Classify URLs using the labels of URLs with the same path template, with built-in Spark functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from shelfcast.llm.expressions import (
    restore_input_columns,
    make_struct,
    running,
    pack_input_columns,
)
from shelfcast.llm.urls import extract_host, extract_path
from shelfcast.operators.columns import alias_columns, union_by_name
from shelfcast.operators.joins import salted_join
from shelfcast.sources.folders import materialize

# Patterns for variable path segments, with or without a file extension. Real paths never contain "#".
WILDCARD_PATTERNS = {
    "#number": r"\d[\d_-]*",
    "#id": r"(?=[^.]*\d)(?:[\p{XDigit}-]{8,}|\p{Alnum}{16,})",
}
COUNT_COLUMNS = ("urls", "labelled", "bad")
# Tree nodes are keyed by a hash of their ancestor segments, to avoid repeating long paths at every level.
NODE_KEYS = ("host", "level", "above")


@dataclass(frozen=True)
class TemplateFilter:
    """Builds a prefix tree of path segments per host and rejects leaves whose labelled URLs are mostly bad.

    Path depth is unlimited. Numbers and IDs are replaced with wildcards, as are a node's children with fewer than
    ``min_support`` URLs each, provided there are at least ``min_variants`` of them. Children with at least
    ``min_labels`` labels are pooled with siblings that have the same majority label, and are merged unless their
    bad-label rate is more than ``max_deviation`` standard errors from the pool's. Merged branches combine their
    children, which may then be merged too.

    A template's purity is its bad-label rate, smoothed with ``prior_labels`` pseudo-counts at ``prior_purity``.
    Templates are rejected at ``max_purity`` or above, so those without evidence are kept. With ``lean_on_host``, the
    host's purity is used as the prior instead, so sparsely labelled templates on a bad host are also rejected.

    URL counts are pre-aggregated per path before any shuffle, and the tree stays in DataFrames regardless of host size.
    """

    max_purity: float = 0.8
    prior_purity: float = 0.5
    prior_labels: float = 2.0
    lean_on_host: bool = False
    min_support: int = 3
    min_variants: int = 8
    min_labels: int = 5
    max_deviation: float = 2.0
    url: str = "url"
    label: str = "bad"

    def judge(self, pages: DataFrame) -> DataFrame:
        """Add ``host``, ``path``, ``template``, the template's ``purity`` and a ``rejected`` flag to each row.

        The ``label`` column is true for bad, false for good and null for unlabelled. Existing columns with the output
        names are overwritten; all rows and other columns are preserved. Duplicate rows are each counted. A URL that is
        null or lacks ``://`` gets an empty host and path. URL length is unlimited, and empty input gives empty output.
        """
        url = col(self.url)
        is_bad = col(self.label).cast("boolean")
        urls = pack_input_columns(
            pages, {"host": extract_host(url), "path": extract_path(url), "bad": is_bad}
        )
        urls = urls.withColumn("shape", self._shape(col("path")))
        counts = {"urls": count("*"), "labelled": count("bad"), "bad": count_if("bad")}
        shapes = self._grow(urls.groupBy("host", "shape").agg(*alias_columns(counts)))

        scores = salted_join(
            shapes, self._purities(shapes), ["host", "template"], "shapes"
        )
        scores = materialize(
            scores.select("host", "shape", "template", "purity", "urls"), "templates"
        )
        output_columns = {
            name: col(name) for name in ("host", "path", "template", "purity")
        }
        scored_urls = salted_join(urls, scores, ["host", "shape"], "urls")
        return restore_input_columns(
            scored_urls,
            {**output_columns, "rejected": col("purity") >= self.max_purity},
        )

    def _purities(self, shapes: DataFrame) -> DataFrame:
        def smooth_purity(
            bad_count: Column, label_count: Column, prior_mean: Column
        ) -> Column:
            return (bad_count + self.prior_labels * prior_mean) / (
                label_count + self.prior_labels
            )

        counts = {
            "shapes": count("*"),
            "bad": F.sum("bad"),
            "labelled": F.sum("labelled"),
        }
        leaves = shapes.groupBy("host", "template").agg(*alias_columns(counts))
        prior = lit(self.prior_purity)
        if self.lean_on_host:
            host_aggs = {
                "leaves": count("*"),
                "prior": smooth_purity(F.sum("bad"), F.sum("labelled"), prior),
            }
            hosts = leaves.groupBy("host").agg(*alias_columns(host_aggs))
            leaves = salted_join(leaves, hosts, ["host"], "leaves")
            prior = col("prior")
        purity = smooth_purity(col("bad"), col("labelled"), prior).alias("purity")
        return leaves.select("host", "template", "shapes", purity)

    def _shape(self, path: Column) -> Column:
        def apply_wildcards(segment: Column) -> Column:
            for wildcard, pattern in WILDCARD_PATTERNS.items():
                segment = regexp_replace(
                    segment, rf"\A{pattern}(?=(?:\.\p{{Alnum}}{{1,5}})?\z)", wildcard
                )
            return segment

        return transform(array_remove(split(path, "/"), ""), apply_wildcards)

    def _grow(self, shapes: DataFrame) -> DataFrame:
        """Assign a ``template`` to each path shape.

        Each iteration evaluates all levels at once and applies only the merge closest to the root on each path, since
        it may change the counts below it. Paths with no merge are finished. The number of iterations therefore depends
        on the number of merges on a path, not on its length.
        """
        initial_columns = {
            "leaf": monotonically_increasing_id(),
            "names": col("shape"),
            "settled": lit(0),
        }
        pending = materialize(shapes.withColumns(initial_columns), "shapes")
        finished = []
        level = col("merge.level")
        while True:
            edges = _steps(pending)
            merges = salted_join(
                edges, self._merges(edges), [*NODE_KEYS, "segment"], "shapes"
            ).dropna(subset="pool")
            top_merges = merges.groupBy("leaf").agg(
                F.min(struct("level", "pool")).alias("merge")
            )
            names = transform(
                "names",
                lambda name, i: when(i == level, col("merge.pool")).otherwise(name),
            )
            merged = {"names": names, "settled": coalesce(level + 1, size("names"))}
            merged = materialize(
                pending.join(top_merges, "leaf", "left")
                .withColumns(merged)
                .drop("merge"),
                "shapes",
            )
            is_finished = col("settled") == size("names")
            pending = merged.filter(~is_finished)
            finished = [*finished, merged.filter(is_finished)]
            if pending.isEmpty():
                return union_by_name(finished).select(
                    *shapes.columns, concat_ws("/", lit(""), "names").alias("template")
                )

    def _merges(self, edges: DataFrame) -> DataFrame:
        """Return the child nodes to merge, each with its target ``pool``."""
        sums = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
        urls, labelled, bad = map(col, COUNT_COLUMNS)
        majority_label = when(2 * bad > labelled, "#bad").otherwise("#good")
        pool = when(urls < self.min_support, "#any").when(
            labelled >= self.min_labels, majority_label
        )
        branches = edges.groupBy(*NODE_KEYS, "segment").agg(
            count("*").alias("shapes"), *sums
        )
        branches = materialize(
            branches.withColumn("pool", pool).dropna(subset="pool"), "branches"
        )

        pool_aggs = {
            "n": count("*"),
            "siblings": count("*"),
            "share": try_divide(F.sum(bad), F.sum(labelled)),
        }
        pools = branches.groupBy(*NODE_KEYS, "pool").agg(*alias_columns(pool_aggs))
        bad_rate = col("share")
        siblings = col("siblings")
        is_close = F.abs(bad - labelled * bad_rate) <= self.max_deviation * sqrt(
            labelled * bad_rate * (1 - bad_rate)
        )
        can_merge = when(
            col("pool") == "#any", siblings >= self.min_variants
        ).otherwise((siblings > 1) & is_close)
        branches = salted_join(branches, pools, [*NODE_KEYS, "pool"], "n")
        return branches.filter(can_merge).select(
            *NODE_KEYS, "segment", "shapes", "pool"
        )


def _steps(shapes: DataFrame) -> DataFrame:
    """Explode path shapes into one row per segment that can still be merged, keyed by its parent node."""
    hashes = transform("names", lambda name, level: xxhash64(level, name))
    parent_hashes = array_prepend(
        running(hashes, lambda left, right: left.bitwiseXOR(right), "long"), 0
    )
    edges = zip_with(
        "names",
        parent_hashes,
        lambda segment, parent: make_struct(segment=segment, above=parent),
    )
    rows = shapes.select(
        "leaf",
        "host",
        "settled",
        *COUNT_COLUMNS,
        posexplode(edges).alias("level", "step"),
    )
    return (
        rows.select("*", "step.*")
        .filter(isnotnull("segment") & (col("level") >= col("settled")))
        .drop("step")
    )
