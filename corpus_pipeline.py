"""Build a training mix from raw documents: language filtering, deduplication, decontamination, redaction and mixing.

Each stage consumes the output of the previous one. Columns outside the documents schema are dropped to avoid name
collisions. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from shelfcast.llm.decontamination import BenchmarkSearch
from shelfcast.llm.expressions import word_count
from shelfcast.llm.jobs import MIXER, SIMHASH_DEDUPLICATOR, SOURCE_WEIGHTS
from shelfcast.llm.language import LanguageIdentifier, has_letter
from shelfcast.llm.mixing import assign_cyclic_weights
from shelfcast.llm.secret_scan import SecretScanner
from shelfcast.llm.tables import read_corpus_table
from shelfcast.sources.folders import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the documents' labels and drop texts it cannot classify unambiguously.

    Drops texts that are null, contain no letters, match no language or tie between two. Nulls in other columns and
    duplicate rows are preserved. If there are no labels to train on, every text containing a letter is kept.
    """
    docs = docs.select(*COLUMNS)
    model = LanguageIdentifier().fit(docs)
    return model.keep(docs) if model.languages else docs.filter(has_letter(col("text")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash, keeping the document with the smallest id (nulls last) in each group.

    Exact duplicate rows are treated as a group too, as are texts that are null or have no words.
    """
    return SIMHASH_DEDUPLICATOR.deduplicate(docs.select(*COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a verbatim or edited benchmark item. Keep nulls, empty texts and clean duplicates."""
    return BenchmarkSearch().clean(
        docs.select(*COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` for changed texts. Preserve all rows and nulls."""
    redacted_df = SecretScanner().redact(
        docs.select(*COLUMNS, col("text").alias("before"))
    )
    n_chars = when(col("text") != col("before"), length("text")).otherwise(
        col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, adding ``size`` (word count) and ``copy_no``.

    Null is treated as a separate source, a null text has zero words, and duplicate rows count as separate documents.
    """
    sized_df = docs.select(*COLUMNS, word_count(col("text")).alias("size"))
    return MIXER.mix(sized_df, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``, materializing each result in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
