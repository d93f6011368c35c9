"""Predefined corpus jobs. Each runs one operator with production settings on a full table in the data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    when,
)

from shelfcast.llm.chat import PerspectiveRotation
from shelfcast.llm.collocations import CollocationMiner
from shelfcast.llm.decontamination import BenchmarkSearch
from shelfcast.llm.divergence import SourceAudit
from shelfcast.llm.embeddings import EmbeddingDeduplicator
from shelfcast.llm.expressions import word_count
from shelfcast.llm.language import LanguageIdentifier
from shelfcast.llm.mixing import SourceMixer, assign_cyclic_weights
from shelfcast.llm.pieces import SentencePieceCodec
from shelfcast.llm.revisits import resolve_revisits
from shelfcast.llm.secret_scan import SECRET_PATTERNS, SecretScanner
from shelfcast.llm.simhash import SimHash
from shelfcast.llm.tables import read_corpus_table
from shelfcast.llm.toxicity import ToxicityTrainer
from shelfcast.llm.url_templates import TemplateFilter
from shelfcast.llm.urls import Rule, extract_host, match_longest_rule, extract_path
from shelfcast.operators.columns import alias_columns, union_by_name
from shelfcast.sources.folders import materialize

URL_RULES = (
    Rule("net", "/", block=True),
    Rule("example.net", "/en/", block=False),
    Rule("example.com", "/de/", block=True),
    Rule("org", "/fr/", block=False),
)
# Gambling, drug and adult spam keywords. A match in the page text is only a weak label, not a block decision.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "escort",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

TOXICITY_THRESHOLD = 0.3
SIMHASH_DEDUPLICATOR = SimHash(shingle_words=3, max_distance=2)
SOURCE_WEIGHTS = (5, 2, 1)
MIXER = SourceMixer(budget=1.5, max_copies=2)
PIECE_MODEL = "piece_bpe_32k.model"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching URL rule, falling back to the purity of its path template.

    Labels come from page content rather than URLs: ``spam`` flags pages whose text contains a spam keyword. A fifth
    of the ids are ``held_out`` from labelling to evaluate the templates' precision and recall.
    """
    url = col("url")
    held_out = _in_fold(0, of=5, key="page_id")
    is_spam = regexp_replace("html", "<[^<>]*+>", " ").rlike(
        rf"(?i)(?<![a-z])(?:{'|'.join(SPAM_WORDS)})(?![a-z])"
    )
    page_cols = {
        "host": extract_host(url),
        "path": extract_path(url),
        "held_out": held_out,
        "spam": is_spam,
    }
    pages = materialize(
        read_corpus_table(spark, data_dir, "pages").select(
            "page_id", url, *alias_columns(page_cols)
        ),
        "pages",
    )
    rule = match_longest_rule(col("host"), col("path"), URL_RULES)
    label_cols = {
        "rule": rule["name"],
        "ruled_out": rule["block"],
        "bad": when(~col("held_out"), col("spam")),
    }
    classified = TemplateFilter(lean_on_host=True).judge(pages.withColumns(label_cols))
    verdict = (
        when(coalesce("ruled_out", "rejected"), "block")
        .otherwise("allow")
        .alias("verdict")
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict,
        "template",
        "purity",
        "held_out",
        "spam",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and locate benchmark items in each document, allowing at most one edit per ten characters."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    annotated = BenchmarkSearch().mark(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    match_count = size("matches")
    return annotated.select(
        "doc_id",
        (match_count > 0).alias("contaminated"),
        match_count.alias("n_items"),
        "matches",
    )


def resolved_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each not-modified WARC revisit record to the content and headers of the original response."""
    return resolve_revisits(read_corpus_table(spark, data_dir, "warc_records"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the ids from training to evaluate accuracy."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = ToxicityTrainer().fit(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.transform(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 150% of the corpus word count, with cyclic source weights 5, 2, 1 and up to two copies per row."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", word_count(col("text")).alias("size")),
        "sizes",
    )
    plan = MIXER.plan(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components at cosine similarity >= 0.9, keeping the first of each group."""
    return EmbeddingDeduplicator(threshold=0.9).groups(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at SimHash Hamming distance <= 2, using three-word shingles."""
    groups = SIMHASH_DEDUPLICATOR.groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the ids from training to evaluate accuracy."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = LanguageIdentifier().fit(documents.filter(~held_out))
    return model.transform(documents).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secret spans per document, with counts and a digest for the known kinds. Secret values are omitted."""
    documents = read_corpus_table(spark, data_dir, "documents")
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    report_cols = {
        **{f"n_{kind}": size(filter_by_kind(kind)).cast("long") for kind in kinds},
        "base_sha256": sha2(format_spans(filter_by_kind(*kinds)), 256),
        "spans": format_spans(col("secrets")),
    }
    return SecretScanner().scan(documents).select("doc_id", *alias_columns(report_cols))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per speaker, with that speaker as the assistant, and include the training spans."""
    return PerspectiveRotation().render(
        read_corpus_table(spark, data_dir, "conversations")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    return CollocationMiner(min_count=100, max_words=5).mine(
        read_corpus_table(spark, data_dir, "documents"), top=2000
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's divergence from others in its language (``pair``) and 200 most distinctive ``term``s."""
    profiles = SourceAudit(min_documents=3).profile(
        read_corpus_table(spark, data_dir, "documents")
    )
    parts = {
        "pair": profiles.source_distances(),
        "term": profiles.telling_terms(top=200),
    }
    report = union_by_name(
        df.withColumn("part", lit(part)) for part, df in parts.items()
    )
    return report.select("lang", "source", "part", "item", "value", "rank")


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with an EOS token and decode it, returning the token count and digests of both results.

    The model is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    codec = SentencePieceCodec.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / PIECE_MODEL, add_end=True
    )
    report_cols = {
        "n_tokens": size("ids").cast("long"),
        "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), " "), 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return codec.round_trip(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", *alias_columns(report_cols)
    )


def _in_fold(fold: int, of: int, key: str = "doc_id") -> Column:
    return crc32(col(key).cast("string").cast("binary")) % of == fold
