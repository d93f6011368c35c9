"""Test chunk-based phrase counts against brute-force n-gram counts. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfcast.llm import hash_filter, jobs
from shelfcast.llm.collocations import CollocationMiner, count_phrases, parse
from shelfcast.llm.definitions import PHRASE_COLLOCATIONS
from shelfcast.llm.expressions import floor_ratio
from tests.llm.support import lower_ascii, generate_text, run_on_documents
from tests.support import assert_same_rows, rows, table

TEXT_SCHEMA = "lang string, text string"


def reference_ngram_counts(texts, longest: int) -> Counter:
    segments = (
        segment
        for text in texts
        for segment in re.split("[.,;:!?\n-\r]", lower_ascii(text))
    )
    return Counter(
        tuple(words[start : start + size])
        for words in (re.findall("[^ \t]+", segment) for segment in segments)
        for size in range(1, longest + 1)
        for start in range(len(words) - size + 1)
    )


def reference_report(documents, miner: CollocationMiner, top_n: int) -> list[tuple]:
    texts_by_lang, report = defaultdict(list), []
    for lang, text in documents:
        texts_by_lang["und" if lang is None else lang].append(text)
    for lang in sorted(texts_by_lang):
        counts, scored = (
            reference_ngram_counts(texts_by_lang[lang], miner.max_words),
            [],
        )
        num_tokens = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            f" {' '.join(words)} ": words
            for words, freq in counts.items()
            if words[1:] and freq >= miner.min_count
        }
        for phrase, words in candidates.items():
            freq, containing_ngrams = counts[words], (
                ngram
                for other, ngram in candidates.items()
                if phrase in other != phrase
            )
            if not any(
                100 * counts[ngram] >= miner.contained_percent * freq
                for ngram in containing_ngrams
            ):
                split_counts = [
                    (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
                ]
                left, right = min(
                    split_counts,
                    key=lambda pair: 1000 * freq * num_tokens // (pair[0] * pair[1]),
                )
                scored.append(
                    (
                        phrase[1:-1],
                        freq,
                        left,
                        right,
                        num_tokens,
                        1000 * freq * num_tokens // (left * right),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        report += [
            (lang, rank, *row) for rank, row in enumerate(scored[:top_n], start=1)
        ]
    return report


def chunks_of(texts, spacing: int = 8) -> pa.Table:
    return pa.table(
        parse("en", pa.table({"text": pa.array(texts, pa.string())}), 4, spacing)
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aBé\0   \t.", max_size=120), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_counts_each_phrase_once_across_overlapping_chunks(texts, spacing):
    chunks, actual = chunks_of(texts * 2, spacing), {}
    for size in range(1, 6):
        phrase_counts = pa.table(count_phrases("en", chunks, size, None)).to_pylist()
        actual |= {
            tuple(row["text"].decode().split(" ")): row["count"]
            for row in phrase_counts
        }
    assert actual == reference_ngram_counts(texts * 2, 5)


def test_deduplicates_shared_passage_at_any_offset():
    passage = generate_text(2000, "passage")
    chunks = chunks_of(
        [f"{generate_text(i, i)} {passage} {generate_text(3, -i)}" for i in range(30)]
    ).to_pylist()
    assert sum(chunk["owned"] for chunk in chunks if chunk["frequency"] == 30) > 1900
    assert sum(chunk["owned"] for chunk in chunks) < 0.1 * 30 * 2000


@pytest.mark.parametrize(
    "miner, filter_words",
    [
        (CollocationMiner(min_count=6), hash_filter.MAX_WORDS),
        (CollocationMiner(4, 3, 60, trigger_spacing=1), 1),
    ],
)
def test_report_matches_reference_even_with_saturated_filter(
    spark, monkeypatch, miner, filter_words
):
    monkeypatch.setattr(hash_filter, "MAX_WORDS", filter_words)
    rng = random.Random(0)
    words = ["New", "york", "É", "é", "😀", "￿", "a\x1cb", "of", "the", "city,", "\n"]
    documents = [
        (rng.choice(["en", "und", None, ""]), " ".join(rng.choices(words, k=70)))
        for _ in range(120)
    ]
    documents += [("de", "eins zwei drei\tvier  fünf sechs; x y. y x")] * 7
    documents += [("en", "la " * 50_000), ("en", None), ("fr", ""), ("es", "...")]
    input_df = table(spark, documents, TEXT_SCHEMA).withColumns(
        dict.fromkeys(["count", "rank", "owned"], lit("x"))
    )
    expected = reference_report(documents, miner, 40)
    assert (
        rows(miner.mine(input_df.repartition(3), top=40)) == expected
        and len(expected) > 120
    )


def test_scores_are_exact_beyond_64_bits(spark):
    cases = [
        (7, 3, 2, 2),
        (10**13 + 1, 10**14 + 7, 10**13 + 3, 10**13 + 9),
        (2**31, 2**22, 2**31, 2**31 + 1),
    ]
    counts_df = table(spark, cases, "a long, n long, l long, r long")
    scored_df = counts_df.withColumn(
        "score",
        floor_ratio([lit(1000), counts_df.a, counts_df.n], [counts_df.l, counts_df.r]),
    )
    assert rows(scored_df) == sorted(
        (*case, 1000 * case[0] * case[1] // (case[2] * case[3])) for case in cases
    )


def test_empty_table(spark):
    assert CollocationMiner().mine(table(spark, [], TEXT_SCHEMA)).collect() == []


def test_job_matches_reference_sql(spark, medium_dir):
    result = jobs.phrase_collocations(spark, medium_dir).toArrow()
    assert_same_rows(result, run_on_documents(medium_dir, PHRASE_COLLOCATIONS))
    assert result.num_rows > 20
