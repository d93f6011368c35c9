"""Test the toxicity RNN's gradients, sliding windows and accuracy on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from shelfcast.llm import jobs
from shelfcast.llm.characters import TextNormaliser
from shelfcast.llm.recurrent import forward, initialise_weights
from shelfcast.llm.tables import read_corpus_table
from shelfcast.llm.toxicity import ToxicityModel, ToxicityTrainer, TokenisedBatch, embed
from tests.llm.support import create_documents_df, generate_text
from tests.support import rows, table, to_pandas

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed: int) -> str:
    # "zorgblat" is a made-up insult; its suffix varies with the seed.
    return f"{generate_text(30, seed)} zorgblat{generate_text(1, -seed)} {generate_text(30, seed + 0.5)}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(doc_id) if doc_id % 4 == 0 else generate_text(61, doc_id)
        for doc_id in range(240)
    ]
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(243)),
        (0, 0),
        (1, None),
        (None, 1),
    ]
    return ToxicityTrainer(steps=60).fit(
        create_documents_df(spark, [*texts, None, "", "?"]),
        table(spark, labels, LABEL_SCHEMA),
    )


def reference_logit(weights: dict, embeddings: np.ndarray) -> float:
    def run_gru(direction: str, inputs: np.ndarray) -> list[np.ndarray]:
        (uz, ur, uh), (wz, wr, wh) = (
            np.split(weights[f"{direction}_{part}"], 3) for part in ("input", "state")
        )
        (bz, br, bh), hidden_states = np.split(weights[f"{direction}_bias"][:, 0], 3), [
            np.zeros(len(wz))
        ]
        for x in inputs:
            h = hidden_states[-1]
            update, reset = (
                1 / (1 + np.exp(-(u @ x + w @ h + b)))
                for u, w, b in ((uz, wz, bz), (ur, wr, br))
            )
            hidden_states.append(
                (1 - update) * h + update * np.tanh(uh @ x + bh + reset * (wh @ h))
            )
        return hidden_states[1:]

    bidirectional_states = np.hstack(
        [run_gru("ahead", embeddings), run_gru("back", embeddings[::-1])[::-1]]
    )
    attention = np.exp(
        [
            weights["query"] @ np.tanh(weights["attention"] @ state)
            for state in bidirectional_states
        ]
    )
    return (
        weights["output"] @ np.average(bidirectional_states, axis=0, weights=attention)
        + weights["bias"][0]
    )


def test_scores_match_unbatched_reference_network(spark, model):
    texts = [
        generate_toxic_text(1000),
        generate_text(150, 1001),
        f"{generate_text(99, 1002)} zorgblatst",
    ]
    window_size = model.spec.window
    normaliser = TextNormaliser(digits=True)
    expected = []
    for text in texts:
        embeddings = np.array(
            [
                embed(TokenisedBatch(normaliser([word])), model.weights)[0][0]
                for word in text.split()
            ],
            float,
        )
        starts = {
            *range(0, len(embeddings) - window_size, model.spec.stride),
            len(embeddings) - window_size,
        }
        expected.append(
            1
            / (
                1
                + np.exp(
                    -max(
                        reference_logit(
                            model.weights, embeddings[start : start + window_size]
                        )
                        for start in starts
                    )
                )
            )
        )
    assert [
        row[-1] for row in rows(model.transform(create_documents_df(spark, texts)))
    ] == pytest.approx(expected, rel=1e-3)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(values, 0.1)
        for name, values in initialise_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(5, 2, 3))
    mask = np.arange(5)[:, None] < [5, 3]
    d_logits = np.array([0.7, -1.3])
    gradients, d_inputs = forward(weights, inputs, mask, training=True)[1](d_logits)
    assert gradients.keys() == weights.keys()
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        step = 1e-6 * rng.normal(size=values.shape)
        base_logits = forward(weights, inputs, mask)[0]
        values += step
        assert d_logits @ (
            forward(weights, inputs, mask)[0] - base_logits
        ) == pytest.approx((gradient * step).sum(), 1e-3)


def test_windows_overlap_and_reach_the_end_of_each_text():
    windows, offsets = TokenisedBatch(
        TextNormaliser(digits=True)(["a b c d e f g", "", "b a"])
    ).windows(size=4, stride=2)
    assert windows.T.tolist() == [
        [0, 1, 2, 3],
        [2, 3, 4, 5],
        [3, 4, 5, 6],
        [1, 0, -1, -1],
    ]
    assert offsets.tolist() == [0, 3, 3, 4]


def test_detects_unseen_toxic_variant_at_end_of_long_text(spark, model):
    long_text = generate_text(50_000, 1)
    texts = [
        f"{long_text} ZORGBLATIX!",
        long_text,
        None,
        "",
        "...",
        generate_toxic_text(999),
        generate_toxic_text(999),
    ]
    result = model.transform(
        create_documents_df(spark, texts).withColumns(
            {"score": lit("old"), "id": lit(1)}
        )
    )
    assert result.columns == ["doc_id", "text", "score", "id"]
    scores = [score for _, score in rows(result, "doc_id", "score")]
    assert scores[0] > 0.5 and scores[1] < 0.3 and scores[2:5] == [0, 0, 0]
    assert scores[5] == pytest.approx(scores[6]) and scores[5] > 0.5


def test_reloaded_model_produces_identical_scores(spark, model, tmp_path):
    model.save(str(tmp_path / "model"))
    documents = create_documents_df(
        spark, [generate_toxic_text(500), generate_text(9, 500)]
    )
    assert rows(
        ToxicityModel.load(str(tmp_path / "model")).transform(documents)
    ) == rows(model.transform(documents))


def test_training_sample_respects_document_and_character_limits(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(
        ToxicityTrainer,
        "train",
        lambda _, *texts: samples.extend(texts) or {"bias": 0.0},
    )
    documents = create_documents_df(
        spark, [f"{doc_id:010}" * (1 + 9 * (doc_id % 2)) for doc_id in range(100)]
    )
    labels = documents.withColumn("toxic", col("doc_id") % 2)
    ToxicityTrainer(sample_documents=8, sample_characters=350).fit(documents, labels)
    assert [len(texts) for texts in samples] == [8, 3]


def test_empty_tables(spark):
    untrained_model = ToxicityTrainer().fit(
        create_documents_df(spark, []), table(spark, [], LABEL_SCHEMA)
    )
    assert rows(
        untrained_model.transform(create_documents_df(spark, ["word"])), "score"
    ) == [(pytest.approx(0.1),)]
    assert untrained_model.transform(create_documents_df(spark, [])).collect() == []


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = read_corpus_table(spark, medium_dir, "labels")
    result = to_pandas(jobs.toxicity_scores(spark, medium_dir), "doc_id")
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.doc_id
    ]
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.3)).all()
    )
    held_out = result[result.held_out].merge(to_pandas(labels))
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.6 and positive_rates[0] < 0.05

    flipped_label = when(
        col("doc_id").isin(list(held_out.doc_id)), 1 - col("toxic")
    ).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    np.testing.assert_allclose(
        to_pandas(jobs.toxicity_scores(spark, str(tmp_path)), "doc_id").score,
        result.score,
    )
