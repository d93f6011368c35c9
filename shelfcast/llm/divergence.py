"""Compare term distributions across corpus sources using Pearson chi-squared divergence in exact integer arithmetic."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from shelfcast.llm.expressions import top_n_per_group, floor_ratio
from shelfcast.llm.hash_filter import BloomFilter
from shelfcast.llm.vocabulary import find_frequent_terms, local_terms
from shelfcast.operators.columns import alias_columns, union_by_name
from shelfcast.operators.joins import salted_join
from shelfcast.sources.folders import materialize

# Shares are integers in parts per billion, so a squared difference, and any sum of divergence terms, fits in 64 bits.
SHARE_SCALE = 1_000_000_000


@dataclass(frozen=True)
class SourceAudit:
    """Compares each language's sources over the V terms that occur in at least ``min_documents`` of its documents.

    A term's smoothed share of a source is ``1 + floor(SHARE_SCALE * (count + smoothing) / (N + smoothing * V))``,
    where N is the source's total count of these terms. Language-wide shares use the same formula. The divergence of
    share p from share q is ``floor((p - q) ** 2 / q)``.

    A null text, language or source is treated as an empty string. Texts and terms are never truncated, and duplicate
    rows count as separate documents. Other columns are ignored, and empty input produces empty reports.
    """

    min_documents: int = 3
    smoothing: int = 1
    text: str = "text"
    language: str = "lang"
    source: str = "source"

    def __post_init__(self) -> None:
        if self.min_documents < 1 or self.smoothing < 1:
            raise ValueError("min_documents and smoothing must be at least 1")

    def profile(self, documents: DataFrame) -> SourceProfiles:
        """Count vocabulary terms per source, scanning the texts once."""
        input_columns = {
            "lang": self.language,
            "source": self.source,
            "text": self.text,
        }
        df = documents.select(
            *(
                col(name).cast("string").alias(alias)
                for alias, name in input_columns.items()
            )
        ).fillna("")
        partial_counts = local_terms(df)
        vocabulary = find_frequent_terms(partial_counts, self.min_documents)
        counts = materialize(_counts(partial_counts, vocabulary), "term-counts")
        source_stats = materialize(
            _compute_source_stats(df, counts, vocabulary), "source-totals"
        )

        share_columns = {
            "p": self._share(col("count"), col("total")),
            "q": self._share(col("lang_count"), col("lang_total")),
        }
        term_shares = salted_join(
            counts, source_stats, ["lang", "source"], "used_terms"
        ).withColumns(share_columns)
        return SourceProfiles(
            term_shares, source_stats.withColumn("p", self._share(lit(0), col("total")))
        )

    def _share(self, count: Column, total: Column) -> Column:
        smoothed_total = greatest(total + self.smoothing * col("terms"), lit(1))
        return 1 + floor_ratio(
            [lit(SHARE_SCALE), count + self.smoothing], [smoothed_total]
        )


@dataclass(frozen=True)
class SourceProfiles:
    """Sparse term distributions for all sources, and the reports derived from them.

    ``used`` holds the source share ``p`` and language share ``q`` of each term seen in a source. ``groups`` holds each
    source's default ``p`` for unseen terms. Both include the language's number of ``terms`` and ``sources``.
    """

    used: DataFrame
    groups: DataFrame

    def telling_terms(self, top: int = 200) -> DataFrame:
        """Return the ``top`` most overrepresented terms in each source relative to its language.

        The columns are ``lang``, ``source``, ``item`` (the term), ``value`` (its divergence) and ``rank``. Ties are
        broken by the terms' byte order.
        """
        excess = col("p") - col("q")
        columns = {
            "item": col("term").cast("string"),
            "value": floor_ratio([excess, excess], [col("q")]),
        }
        terms = self.used.filter(excess > 0).select(
            "lang", "source", *alias_columns(columns)
        )
        return top_n_per_group(
            terms, ["lang", "source"], [desc("value"), asc("item")], top
        )

    def source_distances(
        self, tile_sources: int = 64, block_terms: int = 16_384
    ) -> DataFrame:
        """Return pairwise divergences between sources of the same language, with the columns of ``telling_terms``.

        Sources with no terms are included. The source-term matrix is processed blockwise: each task compares two tiles
        of about ``tile_sources`` sources over about ``block_terms`` terms, and returns only partial sums.
        """
        num_blocks = greatest(ceil(col("terms") / block_terms), lit(1))
        num_tiles = ceil(col("sources") / tile_sources)
        tile = col("tile")
        other_tile = col("other")
        common_columns = ("lang", "source", "p", "sources")
        term_block = pmod(xxhash64("term"), num_blocks)
        all_blocks = explode(sequence(lit(0), num_blocks - 1))
        term_shares = self.used.select(
            *common_columns, "term", term_block.alias("block")
        )
        cells = union_by_name(
            [
                term_shares,
                self.groups.select(*common_columns, "terms", all_blocks.alias("block")),
            ]
        )
        cells = cells.withColumn("tile", pmod(xxhash64("source"), num_tiles))
        cells = cells.withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        cells = cells.withColumns(
            {"low": least(tile, other_tile), "high": greatest(tile, other_tile)}
        )

        partial_sums = cells.drop("sources", "other").groupBy(
            "lang", "block", "low", "high"
        )
        partial_sums = partial_sums.applyInArrow(
            _compare_tiles, "lang string, source string, item string, value long"
        )
        pairs = partial_sums.groupBy("lang", "source", "item").agg(
            F.sum("value").alias("value")
        )
        rank_window = Window.partitionBy("lang", "source").orderBy(
            desc("value"), "item"
        )
        return pairs.withColumn("rank", row_number().over(rank_window))


def _counts(partial_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute each vocabulary term's per-source ``count`` and its ``lang_count`` from one row per term and block."""
    keys = ["lang", "term"]
    maybe_in_vocabulary = BloomFilter.of(vocabulary.select(xxhash64(*keys))).passes(
        xxhash64(*keys)
    )
    frequent_terms = (
        partial_counts.select(*keys, "uses")
        .filter(maybe_in_vocabulary)
        .repartition(*keys)
        .join(vocabulary, keys, "semi")
    )
    counts = (
        frequent_terms.select(*keys, inline("uses"))
        .groupBy(*keys, "source")
        .agg(F.sum("count").alias("count"))
    )
    return counts.withColumn(
        "lang_count", F.sum("count").over(Window.partitionBy(*keys))
    )


def _compute_source_stats(
    documents: DataFrame, counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return source-level and language-level totals for every (language, source) pair."""
    keys = ["lang", "source"]
    totals = counts.groupBy(*keys).agg(
        F.count("*").alias("used_terms"), F.sum("count").alias("total")
    )
    source_stats = documents.select(*keys).distinct().join(totals, keys, "left")
    lang_stats = source_stats.groupBy("lang").agg(
        F.count("*").alias("sources"), F.sum("total").alias("lang_total")
    )
    lang_stats = lang_stats.join(
        vocabulary.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left"
    )
    return source_stats.join(lang_stats, "lang").fillna(0)


def _compare_tiles(key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
    """Compute one term block's contribution to the source divergences between two tiles, or within a single tile.

    Block 0 adds a baseline that treats every term as unseen in both sources; each block corrects it for its own terms.
    """
    lang, block, low, high = key
    source_rows = cells.filter(cells["term"].is_null())
    term_rows = cells.filter(cells["term"].is_valid())
    names = source_rows["source"].combine_chunks()
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    default_shares = source_rows["p"].to_numpy()
    tiles = source_rows["tile"].to_numpy()
    shares = np.repeat(default_shares[:, None], len(terms.dictionary), axis=1)
    shares[
        pc.index_in(term_rows["source"], names).to_numpy(), terms.indices.to_numpy()
    ] = term_rows["p"].to_numpy()
    unseen_weight = (
        source_rows["terms"][0].as_py() if block.as_py() == 0 else 0
    ) - len(terms.dictionary)

    sides = np.arange(len(names)) if low == high else tiles
    sources, targets = np.nonzero(sides[:, None] != sides)
    values = unseen_weight * _divergence(
        default_shares[sources], default_shares[targets]
    )
    for source in range(len(names)):
        values[sources == source] += _divergence(
            shares[source], shares[sides != sides[source]]
        ).sum(axis=1)
    columns = {
        "source": names.take(sources),
        "item": names.take(targets),
        "value": values,
    }
    return pa.table({"lang": pa.repeat(lang, len(values)), **columns})


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q
