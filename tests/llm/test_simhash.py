"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql.functions import create_map, lit

from shelfcast.llm import jobs
from shelfcast.llm.simhash import SimHash, compute_fingerprint, find_neighbours
from tests.llm.support import (
    LARGE_TABLE_CONFIG,
    DOCUMENT_SCHEMA,
    create_documents_df,
    generate_text,
    count_shuffles_with_column,
    find_connected_components,
)
from tests.support import rows, table


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints: dict, max_distance: int) -> set:
    pairs = itertools.combinations(sorted(fingerprints), 2)
    return {
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    }


@pytest.mark.parametrize(
    "text", ["", " \t\n", "One", "Ä b", "a b c d", "a b\x0bC\x1cd e", "x y z " * 30_000]
)
def test_fingerprint_matches_reference_implementation(text):
    assert compute_fingerprint(text, 3) % 2**64 == plain_fingerprint(text)


def test_job_matches_brute_force_pairwise_comparison(spark, tmp_path):
    base_words = generate_text(600, 0).split()
    near_duplicates = [
        " ".join([*base_words[:i], "changed", *base_words[i + 1 :]])
        for i in range(0, 600, 15)
    ]
    texts = [
        None,
        "",
        "  ",
        "a",
        "A",
        *near_duplicates,
        *near_duplicates[:5],
        *(generate_text(40, seed) for seed in range(30)),
        generate_text(9000, 1),
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    groups = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in groups.items()
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    ]
    assert rows(jobs.simhash_duplicates(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_index_finds_all_near_duplicate_pairs_even_with_bucket_skew(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(5)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 4))
        for centre in centres
        for n in range(60)
    }
    # Skew one bucket: more fingerprints share their upper 32 bits than the 2,081 values within Hamming distance 2.
    fingerprints |= {
        centres[0] ^ rng.getrandbits(20) for _ in range(2200 if distance <= 2 else 0)
    }
    signed = {fingerprint - 2**63: fingerprint - 2**63 for fingerprint in fingerprints}
    actual = find_neighbours(
        table(spark, [(fingerprint,) for fingerprint in signed], "node long"), distance
    ).collect()
    assert {
        tuple(sorted((node, neighbour)))
        for node, neighbours in actual
        for neighbour in neighbours
    } == find_near_duplicate_pairs(signed, distance)


def test_deduplicate_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(50, seed) for seed in range(3))
    input_rows = [(5, text_a), (None, text_c)] * 2 + [
        (7, text_a.upper()),
        (None, text_a),
        (5, text_b),
        (9, None),
        (8, ""),
    ]
    conflicting_columns = {"identity": create_map(lit(1), lit(2)), "row": lit(3)}
    documents = table(spark, input_rows, DOCUMENT_SCHEMA).withColumns(
        conflicting_columns
    )
    deduplicated = SimHash().deduplicate(documents)
    assert deduplicated.columns == documents.columns
    assert rows(deduplicated, "doc_id", "text") == [
        (None, text_c),
        *sorted([(5, text_a), (5, text_b)]),
        (8, ""),
    ]
    groups = SimHash().groups(documents.withColumn("component_id", lit(0)))
    assert [
        component_id for _, component_id in rows(groups, "doc_id", "component_id")
    ] == [None, None, 5, 5, 5, 5, 5, 8, 8]


def test_texts_are_shuffled_once(spark, settings):
    settings(LARGE_TABLE_CONFIG)
    assert (
        count_shuffles_with_column(
            SimHash().deduplicate(
                create_documents_df(
                    spark, [generate_text(20, seed) for seed in range(4)]
                )
            ),
            "text",
        )
        == 1
    )


def test_empty_table(spark):
    assert SimHash().groups(create_documents_df(spark, [])).count() == 0
