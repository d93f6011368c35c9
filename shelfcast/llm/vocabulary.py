"""Find terms with a minimum document frequency by prefix refinement, as in an iceberg query (Fang et al. 1998)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, least, lit, size, substring, xxhash64

from shelfcast.llm.hash_filter import BloomFilter
from shelfcast.llm.words import TextBuffer, WordSpans, map_by_language
from shelfcast.operators.columns import union_by_name
from shelfcast.sources.folders import materialize

SEPARATORS = bytes(code for code in range(128) if not chr(code).isalpha())
MIN_PREFIX_BYTES = 4
BLOCK_BYTES = 16 << 20


def prefix_lengths() -> Iterator[int]:
    """Yield the prefix length in bytes for each level. Lengths double, so a 1 MB term needs only twenty levels."""
    return (MIN_PREFIX_BYTES << level for level in count())


def local_terms(documents: DataFrame) -> DataFrame:
    """Materialize per-block term statistics in one scan of ``lang``, ``source`` and ``text``, without a shuffle.

    A term is a run of lowercased ASCII letters and non-ASCII characters. ``uses`` holds its occurrence ``count`` per
    ``source``. ``openings`` holds, per level, the number of documents in which it sorts first among the terms sharing
    its prefix, so summing over a prefix's terms counts each document once. The last entry applies to all later levels.
    """
    schema = "term binary, openings array<int>, uses array<struct<source: string, count: long>>"
    return materialize(
        map_by_language(documents, _extract_terms, schema, BLOCK_BYTES), "local-terms"
    )


def find_frequent_terms(local_terms_df: DataFrame, min_documents: int) -> DataFrame:
    """Return each ``term`` per ``lang`` whose document frequency (``documents``) is at least ``min_documents``.

    Takes the output of ``local_terms``. A term's document frequency cannot exceed that of any of its prefixes, so each
    level counts documents per prefix and prunes infrequent prefixes, keeping their terms out of all later shuffles.
    A prefix shorter than its level's prefix length is a complete term.
    """
    candidates_df = local_terms_df.select("lang", "term", "openings")
    frequent_dfs = []
    for level, length in enumerate(prefix_lengths()):
        prefix = substring("term", 1, length)
        is_complete = F.length("term") < length
        doc_freq = F.sum(
            get("openings", least(lit(level), size("openings") - 1))
        ).alias("documents")
        prefixes_df = candidates_df.groupBy("lang", prefix.alias("term")).agg(doc_freq)
        prefixes_df = materialize(
            prefixes_df.filter(col("documents") >= min_documents), "prefixes"
        )
        frequent_dfs.append(prefixes_df.filter(is_complete))
        prefix_filter = BloomFilter.of(
            prefixes_df.filter(~is_complete).select(xxhash64("lang", "term"))
        )
        if not prefix_filter.keys:
            return union_by_name(frequent_dfs)
        candidates_df = materialize(
            candidates_df.filter(~is_complete).filter(
                prefix_filter.passes(xxhash64("lang", prefix))
            ),
            "open-terms",
        )


def _extract_terms(lang: str, documents: pa.Table) -> dict[str, object]:
    texts = TextBuffer.of(documents["text"])
    words = WordSpans.of(texts, SEPARATORS)
    encoded = words.take(np.arange(len(words.starts))).dictionary_encode()
    sort_order = pc.array_sort_indices(encoded.dictionary).to_numpy()
    terms = encoded.dictionary.take(sort_order)
    term_ids = np.argsort(sort_order)[encoded.indices.to_numpy()]
    doc_ids = np.repeat(np.arange(len(documents)), np.diff(words.before(texts.offsets)))

    sources = documents["source"].combine_chunks().dictionary_encode()
    packed_keys, counts = np.unique(
        term_ids << 32 | sources.indices.to_numpy()[doc_ids], return_counts=True
    )
    source_counts = pa.StructArray.from_arrays(
        [sources.dictionary.take(packed_keys & 0xFFFFFFFF), counts], ["source", "count"]
    )
    return {
        "term": terms,
        "openings": _count_prefix_starts(terms, doc_ids, term_ids),
        "uses": pa.ListArray.from_arrays(
            np.searchsorted(packed_keys >> 32, np.arange(len(terms) + 1)), source_counts
        ),
    }


def _count_prefix_starts(
    terms: pa.Array, doc_ids: np.ndarray, term: np.ndarray
) -> pa.Array:
    """Count, per term and level, the documents in which the term sorts first among those sharing its prefix.

    ``doc_ids`` and ``term`` hold each word occurrence's document index and its index into the sorted ``terms``.
    """
    pairs = np.sort(doc_ids << 32 | term)
    doc_ids, term = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)
    non_first_idx = np.flatnonzero(np.diff(doc_ids) == 0) + 1
    doc_freq = np.bincount(term, minlength=len(terms))
    level_counts = []
    for length in prefix_lengths():
        prefix_ids = (
            pc.binary_slice(terms, 0, length).dictionary_encode().indices.to_numpy()
        )
        non_first_idx = non_first_idx[
            prefix_ids[term[non_first_idx]] == prefix_ids[term[non_first_idx - 1]]
        ]
        level_counts.append(
            doc_freq - np.bincount(term[non_first_idx], minlength=len(terms))
        )
        if not len(non_first_idx):
            return pa.ListArray.from_arrays(
                np.arange(len(terms) + 1) * len(level_counts),
                np.column_stack(level_counts).ravel(),
            )
