"""Test the source audit against a dense reference implementation using Python integers. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from shelfcast.llm import hash_filter, jobs, vocabulary
from shelfcast.llm.definitions import SOURCE_DIVERGENCE
from shelfcast.llm.divergence import SourceAudit
from shelfcast.llm.vocabulary import find_frequent_terms, local_terms
from shelfcast.sources.folders import materialize
from tests.llm.support import lower_ascii, generate_text, run_on_documents
from tests.support import assert_same_rows, rows, table

TEXT_SCHEMA = "lang string, source string, text string"


def tokenize(text) -> list[str]:
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_reports(documents, top_n: int) -> tuple[list, list]:
    documents, pairs, distinctive_terms = (
        [(lang or "", source or "", text) for lang, source, text in documents],
        [],
        [],
    )

    def rank_by_score(group: tuple, scores: dict) -> list[tuple]:
        sorted_items = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [
            (*group, item, scores[item], rank)
            for rank, item in enumerate(sorted_items, start=1)
        ]

    def compute_smoothed_distribution(counts: Counter, vocab: list[str]) -> dict:
        total = sum(counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

    for lang in {document[0] for document in documents}:
        lang_docs = [
            (source, tokenize(text))
            for doc_lang, source, text in documents
            if doc_lang == lang
        ]
        vocab = [
            term
            for term, n in Counter(
                term for _, terms in lang_docs for term in set(terms)
            ).items()
            if n >= 3
        ]
        counts = {
            name: Counter(
                term for source, terms in lang_docs if source == name for term in terms
            )
            for name, _ in lang_docs
        }
        q = compute_smoothed_distribution(sum(counts.values(), Counter()), vocab)
        distributions = {
            source: compute_smoothed_distribution(term_counts, vocab)
            for source, term_counts in counts.items()
        }
        for source, p in distributions.items():
            other_sources = (
                (name, other) for name, other in distributions.items() if name != source
            )
            distances = {
                name: sum((p[t] - other[t]) ** 2 // other[t] for t in vocab)
                for name, other in other_sources
            }
            overrepresented = {
                t: (p[t] - q[t]) ** 2 // q[t]
                for t in vocab
                if counts[source][t] and p[t] > q[t]
            }
            pairs += rank_by_score((lang, source), distances)
            distinctive_terms += rank_by_score((lang, source), overrepresented)[:top_n]
    return sorted(pairs), sorted(distinctive_terms)


@pytest.mark.parametrize("filter_words", [hash_filter.MAX_WORDS, 1])
def test_frequent_terms_are_exact_even_with_saturated_filter(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(hash_filter, "MAX_WORDS", filter_words)
    monkeypatch.setattr(vocabulary, "BLOCK_BYTES", 2000)
    rng = random.Random(0)
    words = [
        "".join(rng.choices("aBä語", [9, 1, 1, 1], k=rng.randint(1, 18)))
        for _ in range(3000)
    ]
    texts = [" ".join(words[start : start + 50]) for start in range(0, len(words), 50)]
    texts += ["twice twice twice", "twice2twice", "abcd", "abcde abcdf", "abcdg"]
    doc_frequencies = Counter(term for text in texts for term in set(tokenize(text)))
    frequent_df = find_frequent_terms(
        local_terms(table(spark, [("en", "a", text) for text in texts], TEXT_SCHEMA)), 3
    )
    assert rows(frequent_df, "term", "documents") == sorted(
        (term.encode(), n) for term, n in doc_frequencies.items() if n >= 3
    )


def test_prunes_terms_with_rare_prefixes(spark, monkeypatch):
    candidate_counts = []

    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        if label == "open-terms":
            candidate_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(vocabulary, "materialize", materialize_spy)
    rng = random.Random(1)
    noise_texts = [
        " ".join(
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60)) for _ in range(200)
        )
        for _ in range(9)
    ]
    terms_df = local_terms(
        table(
            spark,
            [("en", "a", f"{text} everywhere") for text in noise_texts],
            TEXT_SCHEMA,
        ).coalesce(1)
    )
    assert rows(find_frequent_terms(terms_df, 3), "term") == [(b"everywhere",)]
    assert (
        terms_df.count() == 1801
        and len(candidate_counts) == 2
        and max(candidate_counts) < 20
    )


def test_reports_match_reference_for_any_tile_size(spark):
    rng = random.Random(2)
    sources = ["web"] * 4 + ["books", "é", "😀", "￿", "", None]
    documents = [
        (lang, rng.choice(sources), generate_text(60, n, lang))
        for n, lang in enumerate(["en", "de", "el"] * 25)
    ]
    documents += [("en", "copies", "Tied_terms tied-TERMS " + "x" * 5000)] * 3 + [
        ("en", "long", generate_text(40_000, 0))
    ]
    documents += [
        ("en", "silent", None),
        (None, "a", "too rare"),
        ("", "b", ""),
        ("alone", "a", "one source"),
    ]
    input_df = table(spark, documents, TEXT_SCHEMA).withColumns(
        dict.fromkeys(["term", "count", "p", "rank"], lit(1))
    )
    profiles, (expected_pairs, expected_terms) = SourceAudit().profile(
        input_df
    ), reference_reports(documents, 15)
    assert rows(profiles.telling_terms(top=15)) == expected_terms
    assert (
        rows(profiles.source_distances())
        == rows(profiles.source_distances(2, 300))
        == expected_pairs
    )
    assert ("", "a", "b", 0, 1) in expected_pairs and any(
        source == "silent" for _, source, *_ in expected_pairs
    )


def test_empty_table(spark):
    profiles = SourceAudit().profile(table(spark, [], TEXT_SCHEMA))
    assert (
        profiles.source_distances().collect()
        == profiles.telling_terms().collect()
        == []
    )


def test_job_matches_reference_sql(spark, medium_dir):
    result = jobs.source_divergence(spark, medium_dir).toArrow()
    assert_same_rows(result, run_on_documents(medium_dir, SOURCE_DIVERGENCE))
    assert set(result["part"].to_pylist()) == {"pair", "term"}
