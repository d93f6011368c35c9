"""Test the corpus pipeline stages individually and end to end. All texts and credentials are synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from shelfcast.llm.tables import SCHEMAS
from tests.llm.support import generate_text
from tests.support import rows, table

BENCHMARK_TEXT = generate_text(30, "item")
LONG_TEXT = generate_text(30_000, "long")
EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "a", None),
    (2, "", None, None, 0),
    *[(3, generate_text(40, 3), "en", "a", 1)] * 2,
    (None, generate_text(40, 4, "de"), "de", None, None),
    (5, LONG_TEXT, None, "b", len(LONG_TEXT)),
]
EXPECTED_EDGE_CASE_IDS = {
    "language_id": [None, 3, 3, 5],
    "simhash_near_dedup": [None, 1, 3, 5],
    "benchmark_decontamination": [None, 1, 2, 3, 3, 5],
    "secret_scan": [None, 1, 2, 3, 3, 5],
    "source_mixing": [None, None, 1, 1, 2, 2, 3, 3, 3, 3, 5],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        (generate_text(60, seed, language), language)
        for seed, language in enumerate(["en", "de"] * 30)
    ]
    texts += [
        ("1234 5678", "en"),
        (texts[0][0].upper(), "en"),
        (f"{generate_text(40, 'before')} {BENCHMARK_TEXT.replace(' ', 'x ', 3)}", "en"),
        (f"{generate_text(40, 'leak')} api_key: 'q8Zr-Kd3_Xw7Pn5T", "en"),
    ]
    documents = [
        (doc_id, text, lang, "abc"[doc_id % 3], len(text))
        for doc_id, (text, lang) in enumerate(texts)
    ]
    table(spark, documents, SCHEMAS["documents"]).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    table(spark, [(1, BENCHMARK_TEXT)], SCHEMAS["benchmark"]).write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_final_mix_reflects_every_stage(spark, data_dir):
    mix = corpus_pipeline.run(spark, data_dir).collect()
    assert {row.doc_id for row in mix if row.source != "c"} == {
        doc_id for doc_id in (*range(60), 63) if doc_id % 3 != 2
    }
    assert 62 not in {row.doc_id for row in mix}
    assert {row.text for row in mix if row.doc_id == 63} == {
        f"{generate_text(40, 'leak')} [SECRET]"
    }
    assert all(row.n_chars == len(row.text) and row.copy_no in (0, 1) for row in mix)
    assert sum(row.size for row in mix) == pytest.approx(1.5 * (60 * 60 + 41), abs=60)


@pytest.mark.parametrize("label, kept", [("en", [0, 1]), (None, [0, 1, 2])])
def test_unknown_language_is_dropped_unless_corpus_is_unlabelled(
    spark, data_dir, label, kept
):
    texts = [
        (generate_text(900, 0), label),
        (generate_text(30, 1), None),
        (generate_text(30, 2, "el"), None),
        ("1234", None),
    ]
    documents = table(
        spark,
        [(doc_id, *pair, "a", 0) for doc_id, pair in enumerate(texts)],
        SCHEMAS["documents"],
    )
    assert [
        row[0]
        for row in rows(
            corpus_pipeline.keep_known_languages(spark, documents, data_dir)
        )
    ] == kept


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_tables(spark, data_dir, name, stage):
    conflicting_columns = dict.fromkeys(
        ["score", "lang_pred", "identity", "matches", "before", "size", "copy_no"],
        lit("x"),
    )
    documents = table(spark, EDGE_CASE_DOCUMENTS, SCHEMAS["documents"])
    result = stage(spark, documents.withColumns(conflicting_columns), data_dir)
    assert result.columns == documents.columns + (
        ["size", "copy_no"] if name == "source_mixing" else []
    )
    actual = rows(result, *documents.columns)
    assert [row[0] for row in actual] == EXPECTED_EDGE_CASE_IDS[name] and set(
        actual
    ) <= set(EDGE_CASE_DOCUMENTS)
    assert (
        stage(spark, table(spark, [], SCHEMAS["documents"]), data_dir).collect() == []
    )
