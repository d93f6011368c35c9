"""Test pigeonhole search against a dynamic programming edit-distance reference."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfcast.llm import decontamination, jobs
from shelfcast.llm.decontamination import BenchmarkSearch, SeedIndex
from shelfcast.llm.edit_distance import find_best_match
from shelfcast.llm.tables import read_corpus_table
from shelfcast.sources.folders import materialize
from tests.llm.support import DOCUMENT_SCHEMA, create_documents_df, generate_text
from tests.support import get_query_plan, rows, table

ITEM_SCHEMA = "item_id long, text string"
# Synthetic benchmark question.
QUESTION = "Which of the 12 moons of Zork is closest to its sun"


def reference_edit_distance(pattern: str, text: str) -> int:
    chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (chars != char)))
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "q", "q" + text[position]])
            + text[position + 1 :]
        )
    return text


@given(
    st.text("abc", min_size=1, max_size=90), st.text("abc", min_size=1, max_size=120)
)
def test_bit_parallel_distance_matches_reference(pattern, text):
    distance, start, end = find_best_match(list(pattern.encode()), list(text.encode()))
    assert (
        distance
        == reference_edit_distance(pattern, text)
        == reference_edit_distance(pattern, text[start:end])
    )


@pytest.mark.parametrize("rate", [0.0, 0.01, 0.1, 0.25])
def test_search_returns_exactly_the_matches_within_max_edit_distance(rate):
    rng = random.Random(0)
    items = [(i, generate_text(rng.randint(1, 45), i)) for i in range(12)]
    texts = [
        " ".join(
            f"{generate_text(n % 3 * 9, n)} {apply_random_edits(item, max(int(rate * len(item)) + n % 4 - 1, 0), rng)}".split()
        )
        for _, item in items
        for n in range(8)
    ]
    expected = [
        [
            (d, item_id)
            for item_id, item in items
            if (d := reference_edit_distance(item, f" {text} "))
            <= int(rate * len(item))
        ]
        for text in texts
    ]
    actual = SeedIndex(items, rate).search(texts)
    assert [sorted(match[:2] for match in matches) for matches in actual] == [
        sorted(matches) for matches in expected
    ]
    assert 20 < sum(map(bool, expected)) < len(texts)


@pytest.mark.parametrize("shard_characters", [60, 10_000])
def test_spans_use_original_text_offsets_for_any_shard_size(spark, shard_characters):
    other_item = generate_text(20, "other")
    near_match = "WHICH of the 12\n moons -- of Zork, is nearest to its sun"
    items_df = table(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION),
            (None, other_item),
            (3, None),
            (4, ""),
            (5, "?!"),
        ],
        ITEM_SCHEMA,
    )
    prefix = f"😀 {generate_text(40_000, 0)} "
    input_rows = [
        (1, f"{prefix}{near_match}? {other_item}"),
        (2, None),
        (3, ""),
        (4, "of the"),
    ]
    input_rows += [(None, f"{QUESTION} {QUESTION}")] * 2
    documents_df = table(spark, input_rows, DOCUMENT_SCHEMA).withColumns(
        {"matches": lit(1), "row": lit(2)}
    )
    search = BenchmarkSearch(shard_characters=shard_characters)
    end = len(prefix + near_match)
    assert rows(search.mark(documents_df, items_df), "doc_id", "matches") == [
        *[(None, [(0, 1, 0, len(QUESTION), len(QUESTION))])] * 2,
        (
            1,
            [
                (0, None, end + 2, end + 2 + len(other_item), len(other_item)),
                (4, 1, len(prefix), end, len(QUESTION)),
            ],
        ),
        *((doc_id, []) for doc_id in (2, 3, 4)),
    ]
    assert rows(search.clean(documents_df, items_df)) == [
        (2, None, 1, 2),
        (3, "", 1, 2),
        (4, "of the", 1, 2),
    ]


def test_finds_short_items(spark):
    # Synthetic benchmark questions.
    items = ["What is 17 * 23 + 5?", "十七乘以二十三是多少", "Z"]
    documents_df = create_documents_df(
        spark,
        [
            *(f"{generate_text(9, 0)} {item} {generate_text(9, 1)}" for item in items),
            "what is 17 * 28 + 5",
        ],
    )
    actual = rows(
        BenchmarkSearch().mark(
            documents_df, table(spark, list(enumerate(items)), ITEM_SCHEMA)
        ),
        "doc_id",
        "matches",
    )
    assert [
        [(match.item_id, match.distance, match.length) for match in matches]
        for _, matches in actual
    ] == [[(0, 0, 15)], [(1, 0, 10)], [(2, 0, 1)], [(0, 1, 15)]]


def test_additional_shards_materialize_matches_without_text(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = [(i, generate_text(12, f"item {i}")) for i in range(6)]
    contaminated = [f"{generate_text(9, i)} {text}" for i, text in items]
    documents_df = create_documents_df(
        spark,
        [
            *contaminated,
            *contaminated,
            None,
            *(generate_text(30, i) for i in range(50)),
        ],
    )
    clean_df = BenchmarkSearch(shard_characters=150).clean(
        documents_df, table(spark, items, ITEM_SCHEMA)
    )
    assert rows(clean_df) == rows(documents_df.filter("doc_id >= 12"))
    assert all("string" not in df.schema.simpleString() for df in materialized_dfs)
    assert 0 < max(df.count() for df in materialized_dfs) <= len(items)


@pytest.mark.parametrize("block_bytes", [1, 2000, decontamination.BLOCK_BYTES])
def test_multiple_indexes_share_one_scan_and_match_reference(
    spark, settings, monkeypatch, block_bytes
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(1)
    items = [(i, generate_text(9, f"item {i}")) for i in range(12)]
    raw_texts = (
        f"{apply_random_edits(items[n % 12][1], n % 9, rng)} {generate_text(5, n)} {items[n % 5][1] * (n % 2)}"
        for n in range(40)
    )
    texts = [*(" ".join(raw_text.split()) for raw_text in raw_texts), None, ""]
    documents_df = materialize(
        create_documents_df(spark, texts).coalesce(1), "documents"
    )
    marked_df = BenchmarkSearch(index_characters=100).mark(
        documents_df, table(spark, items, ITEM_SCHEMA)
    )
    assert get_query_plan(marked_df).count(
        "FileScan"
    ) == 1 and "Exchange" not in get_query_plan(marked_df)
    expected = [
        sorted(
            (d, item_id)
            for item_id, item in items
            if (d := reference_edit_distance(item, f" {text or ''} "))
            <= len(item) // 10
        )
        for text in texts
    ]
    assert [
        [match[:2] for match in matches]
        for _, matches in rows(marked_df, "doc_id", "matches")
    ] == expected
    assert {0, 1, 2} <= set(map(len, expected))


def test_repetitive_text_is_verified_once():
    assert SeedIndex([(1, "a" * 100)], 0.1).search(["a" * 20_000]) == [
        [(0, 1, 0, 100, 100)]
    ]


def test_empty_tables(spark):
    assert (
        BenchmarkSearch()
        .clean(create_documents_df(spark, [QUESTION]), table(spark, [], ITEM_SCHEMA))
        .count()
        == 1
    )
    assert (
        BenchmarkSearch()
        .mark(
            create_documents_df(spark, []), table(spark, [(1, QUESTION)], ITEM_SCHEMA)
        )
        .collect()
        == []
    )


def test_job_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        text for _, text in read_corpus_table(spark, medium_dir, "benchmark").collect()
    ]
    documents = rows(
        read_corpus_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    contaminated_ids = {
        doc_id for doc_id, text in documents if any(item in text for item in items)
    }
    result = rows(
        jobs.benchmark_contamination(spark, medium_dir), "doc_id", "contaminated"
    )
    assert contaminated_ids and result == [
        (doc_id, doc_id in contaminated_ids) for doc_id, _ in documents
    ]
