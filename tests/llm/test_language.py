"""Test language identification against a reference naive Bayes implementation and on held-out documents."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from shelfcast.llm import jobs
from shelfcast.llm.language import LanguageIdentifier, LanguageModel
from shelfcast.llm.tables import read_corpus_table
from tests.llm.support import SYLLABLES, create_documents_df, generate_text
from tests.support import rows, table

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (generate_text(80, seed, language), language)
        for language in SYLLABLES
        for seed in range(10)
    ]
    return LanguageIdentifier().fit(
        table(
            spark,
            [*examples, (None, "xx"), ("123", "yy"), ("abc", None)],
            LABELLED_SCHEMA,
        )
    )


def test_scores_match_reference_naive_bayes(spark):
    def count_ngrams(text):
        return Counter(
            f" {text} "[start : start + n]
            for n in (1, 2)
            for start in range(len(text) + 3 - n)
        )

    examples = [("aab ab", "one"), ("abba", "one"), ("bb cab", "two")]
    log_joint = {}
    for language, doc_count in (("one", 2), ("two", 1)):
        counts = sum(
            (count_ngrams(text) for text, label in examples if label == language),
            Counter(),
        )
        total = counts.total() + 0.5 * 2**17
        log_likelihood = sum(
            n * math.log((counts[ngram] + 0.5) / total)
            for ngram, n in count_ngrams("cab").items()
        )
        log_joint[language] = math.log(doc_count / 3) + log_likelihood
    fitted_model = LanguageIdentifier(longest=2).fit(
        table(spark, examples, LABELLED_SCHEMA)
    )
    ((language, score),) = rows(
        fitted_model.transform(create_documents_df(spark, ["Cab, 12!"])),
        "lang_pred",
        "score",
    )
    assert language == max(log_joint, key=log_joint.get)
    assert score == pytest.approx(
        1 / (1 + math.exp(-abs(log_joint["one"] - log_joint["two"]) / 2)), 1e-5
    )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    mixed_language_text = (
        generate_text(2000, 0, "en") + " " + generate_text(60_000, 0, "de")
    )
    texts = [
        generate_text(5, 99, "el").upper(),
        mixed_language_text,
        None,
        "",
        "12 ?! 😀",
        "sch ü",
        "sch ü",
    ]
    result = model.transform(
        create_documents_df(spark, texts).withColumns(
            {"score": lit("old"), "language": lit(1)}
        )
    )
    assert result.columns == ["doc_id", "text", "score", "language", "lang_pred"]
    actual = rows(result, "doc_id", "lang_pred", "score")
    assert [language for _, language, _ in actual] == [
        "el",
        "de",
        "und",
        "und",
        "und",
        "de",
        "de",
    ]
    assert [score for _, _, score in actual[2:5]] == [0, 0, 0] and actual[5][
        2
    ] == actual[6][2] > 0.9


def test_tie_is_broken_alphabetically_and_document_is_filtered_out(spark):
    tied_model = LanguageIdentifier().fit(
        table(spark, [("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    )
    assert rows(
        tied_model.transform(create_documents_df(spark, ["same"])), "lang_pred", "score"
    ) == [("a", 0.5)]
    assert tied_model.keep(create_documents_df(spark, ["same"])).count() == 0


def test_filter_drops_unknown_languages_and_retains_most_other_documents(
    spark, medium_dir
):
    # Synthetic sentences and gibberish.
    unknown_texts = [
        "Съешь же ещё этих мягких булок " * 9,
        "今天的天气很好我们去公园散步" * 9,
        "xq zzkj qqq wvx kjq " * 9,
    ]
    documents = read_corpus_table(spark, medium_dir, "documents")
    model = LanguageIdentifier().fit(documents)
    assert (
        model.keep(create_documents_df(spark, unknown_texts), min_score=0).count() == 0
    )
    assert model.keep(documents).count() >= 0.99 * documents.count()


def test_reloaded_model_filters_to_requested_languages(spark, model, tmp_path):
    model.save(str(tmp_path / "model"))
    documents = create_documents_df(
        spark, [*(generate_text(20, 50, language) for language in SYLLABLES), None]
    )
    assert rows(
        LanguageModel.load(str(tmp_path / "model")).keep(documents, languages=["de"]),
        "doc_id",
    ) == [(1,)]


def test_empty_tables(spark, model):
    untrained_model = LanguageIdentifier().fit(table(spark, [], LABELLED_SCHEMA))
    assert rows(
        untrained_model.transform(create_documents_df(spark, ["word"])),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    assert model.transform(create_documents_df(spark, [])).collect() == []


def test_fit_raises_when_too_many_languages_to_broadcast(spark):
    with pytest.raises(ValueError, match="256 languages"):
        LanguageIdentifier().fit(
            table(spark, [("word", str(i)) for i in range(300)], LABELLED_SCHEMA)
        )


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    documents = read_corpus_table(spark, medium_dir, "documents")
    result = jobs.language_predictions(spark, medium_dir).join(documents, "doc_id")
    held_out = rows(result.filter("held_out"), "lang_pred", "lang")
    assert len(held_out) > 150 and sum(
        predicted == label for predicted, label in held_out
    ) > 0.95 * len(held_out)
