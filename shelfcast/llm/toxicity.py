"""Score text toxicity with a recurrent network over overlapping windows of words."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from shelfcast.features.stage import Stage
from shelfcast.llm.characters import (
    BIT_MIX,
    SPACE,
    NormalisedTexts,
    TextNormaliser,
    Kernel,
    map_texts,
    ngram_hashes,
    batch_texts,
)
from shelfcast.llm.recurrent import Adam, Weights, forward, initialise_weights, sigmoid
from shelfcast.llm.simhash import shingle_hashes
from shelfcast.operators.columns import union_by_name
from shelfcast.sources.folders import materialize

SHORTEST_NGRAM, LONGEST_NGRAM = 3, 8
# Words and n-grams are counted in a large hash table, and the most informative feature per slot gets an embedding.
COUNT_BITS, SLOT_BITS, EMBEDDING_WIDTH = 22, 17, 6
# Minimum feature-label log-likelihood ratios to get an embedding and to initialise it above zero, respectively.
TELLING, SIGNIFICANT = 4.0, 9.0
# Texts with the same MinHash over shingles of this many words are treated as duplicates; only one is used in training.
DEDUP_SHINGLE_WORDS = 5

# Input noise during training keeps the network from fitting the weak label correlations of ordinary words.
INPUT_NOISE = 0.07
UPDATES_PER_BATCH = 2
WINDOWS_PER_PASS = 512
# Large batches are more efficient, because each distinct word is embedded once per batch.
CHARACTERS_PER_GROUP = 1 << 20


@dataclass(eq=False)
class ToxicityTrainer(Stage):
    """Trains the network on document-level labels, scoring each document by its most toxic window.

    Each word's input is its own embedding concatenated with the sum of its character n-gram embeddings, which
    generalises to unseen forms of a known stem. Windows have ``window`` words and start every ``stride`` words; the
    last is aligned to the end of the text.

    Training uses a seeded sample of at most ``sample_documents`` documents and ``sample_characters`` characters per
    class. Batches are class-balanced, and the scores are then corrected for the true class priors.
    """

    id: str = "doc_id"
    text: str = "text"
    label: str = "toxic"
    window: int = 32
    stride: int = 24
    hidden: int = 12
    steps: int = 120
    batch_documents: int = 32
    rate: float = 0.01
    embedding_rate: float = 0.3
    sample_documents: int = 4000
    sample_characters: int = 16_000_000
    seed: int = 0

    def fit(self, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit a model on the documents whose id has a label in ``labels``, which may be the same table.

        Rows with a null id or label are ignored, and a document is toxic if any of its labels is. Unless both classes
        have a text with words, the model scores every such text as the smoothed fraction of toxic labels.
        """
        texts = documents.select(col(self.id).alias("id"), col(self.text).alias("text"))
        doc_labels = labels.select(
            col(self.id).alias("id"), col(self.label).cast("boolean").alias("toxic")
        ).dropna()
        doc_labels = (
            doc_labels.groupBy("id")
            .agg(F.max("toxic").alias("toxic"))
            .join(texts.select("id"), "id", "semi")
        )
        doc_labels = materialize(doc_labels, "labels")
        class_counts = dict(doc_labels.groupBy("toxic").count().collect())
        weights = self.train(*self._sample(texts, doc_labels))
        # Smooth with a 10% toxic prior, so that a model fitted without any labels flags nothing.
        weights["bias"] += math.log(
            (class_counts.get(True, 0) + 0.1) / (class_counts.get(False, 0) + 0.9)
        )
        return ToxicityModel(self, weights)

    def train(self, clean_texts: Sequence[str], toxic_texts: Sequence[str]) -> Weights:
        """Train on two bounded lists of texts, assuming equal class priors, and return the weights."""
        rng = np.random.default_rng(self.seed)
        normaliser = TextNormaliser(digits=True)
        weights = initialise_weights(2 * EMBEDDING_WIDTH, self.hidden, rng)
        texts_by_class = [
            _drop_near_duplicates(
                [text for text in texts if any(map(str.isalnum, text))]
            )
            for texts in (clean_texts, toxic_texts)
        ]
        weights["vocabulary"], weights["embeddings"] = _initialise_embeddings(
            texts_by_class, normaliser
        )
        if not all(texts_by_class):
            weights["output"][:] = 0
            return weights

        optimizer = Adam(weights)
        docs_per_class = self.batch_documents // 2
        targets = np.repeat(np.float32([0, 1]), docs_per_class)
        for step in range(self.steps):
            batch = [
                texts[index]
                for texts in texts_by_class
                for index in rng.integers(len(texts), size=docs_per_class)
            ]
            tokens = TokenisedBatch(normaliser(batch))
            lr_decay = min(1.0, 2 * (1 - step / self.steps))
            vectors, update_embeddings = embed(tokens, weights)
            windows, window_offsets = tokens.windows(self.window, self.stride)
            # The logits are unreliable during warm-up, so pick the window with the most toxic word embedding instead.
            is_warmed_up = step >= self.steps // 4
            logits = (
                _compute_logits(weights, vectors, windows)
                if is_warmed_up
                else vectors[windows, EMBEDDING_WIDTH].max(axis=0)
            )
            top_windows = windows[
                :,
                [
                    start + logits[start:end].argmax()
                    for start, end in pairwise(window_offsets)
                ],
            ]

            d_vectors = np.zeros_like(vectors)
            for _ in range(UPDATES_PER_BATCH):
                rotated = _rotate_windows(top_windows, rng)
                noise = INPUT_NOISE * rng.standard_normal(
                    (*rotated.shape, vectors.shape[1]), np.float32
                )
                logits, backward = forward(
                    weights, vectors[rotated] + noise, rotated >= 0, training=True
                )
                gradients, d_inputs = backward(
                    (sigmoid(logits) - targets) / len(targets)
                )
                optimizer.step(gradients, self.rate * lr_decay)
                np.add.at(d_vectors, rotated, d_inputs)
            update_embeddings(-self.embedding_rate * lr_decay * d_vectors)
        return weights

    def _sample(self, texts: DataFrame, doc_labels: DataFrame) -> list[list[str]]:
        """Sample clean and toxic training texts. Ids are sampled first to avoid shuffling the corpus text."""
        sample_key = xxhash64(lit(self.seed), "id")
        class_filters = [~col("toxic"), col("toxic")]
        sampled_labels = union_by_name(
            doc_labels.filter(class_filter)
            .orderBy(sample_key)
            .limit(self.sample_documents)
            for class_filter in class_filters
        )
        candidates = texts.join(broadcast(sampled_labels), "id").filter(
            F.length("text").between(1, self.sample_characters)
        )
        candidates = candidates.select(
            "toxic", "text", xxhash64(lit(self.seed), "text").alias("draw")
        )
        candidates = materialize(candidates.dropDuplicates(["toxic", "draw"]), "sample")
        samples = []
        for class_filter in class_filters:
            text_lengths = (
                candidates.filter(class_filter)
                .select("draw", F.length("text"))
                .orderBy("draw")
                .take(self.sample_documents)
            )
            num_selected = np.searchsorted(
                np.cumsum([length for _, length in text_lengths]),
                self.sample_characters,
                "right",
            )
            cutoff = text_lengths[num_selected - 1]["draw"] if num_selected else None
            selected = (
                candidates.filter(class_filter & (col("draw") <= cutoff))
                .toArrow()
                .sort_by("draw")
            )
            samples.append(
                [text for batch in batch_texts(selected["text"]) for text in batch]
            )
        return samples


@dataclass(eq=False)
class ToxicityModel(Stage, Model):
    """Adds ``score``, the probability from 0 to 1 that a text is toxic, taken as the maximum over its windows.

    An existing ``score`` column is replaced; all rows and other columns are preserved. Texts are never truncated.
    A text that is null or has no letter or digit scores 0.
    """

    spec: ToxicityTrainer
    weights: Weights

    def _transform(self, documents: DataFrame) -> DataFrame:
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(self.weights)
        window = self.spec.window
        stride = self.spec.stride

        def make_kernel() -> Kernel:
            normaliser = TextNormaliser(digits=True)
            return lambda texts: score_texts(
                broadcast_weights.value,
                TokenisedBatch(normaliser(texts)),
                window,
                stride,
            )

        return documents.withColumn(
            "score",
            map_texts(col(self.spec.text), "double", make_kernel, CHARACTERS_PER_GROUP),
        )


class TokenisedBatch:
    """A batch of texts dictionary-encoded as word ids, with hashes of each distinct word and its n-grams."""

    def __init__(self, texts: NormalisedTexts) -> None:
        # Each segment from one space to the next is a word with its leading space, or the lone space ending a text.
        boundaries = np.append(np.flatnonzero(texts.codes == SPACE), len(texts.codes))
        buffers = [
            None,
            pa.py_buffer(boundaries * texts.codes.itemsize),
            pa.py_buffer(texts.codes),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        is_word = np.diff(boundaries) > 1
        self._numbers = encoded.indices.to_numpy()[is_word]
        self._bounds = np.searchsorted(boundaries[:-1][is_word], texts.bounds)

        _, offsets, data_buffer = encoded.dictionary.buffers()
        starts = (
            np.frombuffer(offsets, np.int64, len(encoded.dictionary) + 1)
            // texts.codes.itemsize
        )
        codes = np.pad(
            np.frombuffer(data_buffer, np.uint32, starts[-1]),
            (0, LONGEST_NGRAM),
            constant_values=SPACE,
        )
        hashes = np.stack(
            [
                hash_array[: starts[-1]]
                for hash_array in ngram_hashes(codes, LONGEST_NGRAM)
            ][SHORTEST_NGRAM - 1 :],
            1,
        )
        remaining_chars = np.repeat(starts[1:] + 1, np.diff(starts)) - np.arange(
            starts[-1]
        )
        ngram_counts = np.clip(remaining_chars - SHORTEST_NGRAM + 1, 1, hashes.shape[1])
        # An n-gram must not cross into the next word, so a word's last character is hashed as a unigram.
        hashes[starts[1:] - 1, 0] = codes[starts[1:] - 1] * BIT_MIX
        self.ngrams = hashes[np.arange(hashes.shape[1]) < ngram_counts[:, None]]
        self.first_ngrams = np.append(0, np.cumsum(ngram_counts))[starts[:-1]]
        self.wholes = (
            np.add.reduceat(
                self.ngrams ^ self.ngrams >> 15, self.first_ngrams, dtype=np.uint32
            )
            * BIT_MIX
        )

    def windows(self, size: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a word id matrix with one column per window, padded with -1, and each text's window offset."""
        lengths = np.diff(self._bounds)
        last_starts = np.maximum(lengths - size, 0)
        window_counts = np.where(lengths > 0, -(-last_starts // stride) + 1, 0)
        window_offsets = np.append(0, np.cumsum(window_counts))
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = self._bounds[text_indices] + np.minimum(
            (np.arange(len(text_indices)) - window_offsets[text_indices]) * stride,
            last_starts[text_indices],
        )
        positions = starts + np.arange(size)[:, None]
        return (
            np.where(
                positions < self._bounds[text_indices + 1],
                self._numbers.take(positions, mode="clip"),
                -1,
            ),
            window_offsets,
        )


def embed(
    tokens: TokenisedBatch, weights: Weights
) -> tuple[np.ndarray, Callable[[np.ndarray], None]]:
    """Return each distinct word's input vector, with a final zero row for padding, and an embedding update callback."""
    vocabulary = weights["vocabulary"]
    embeddings = weights["embeddings"]
    sums = np.zeros((len(tokens.wholes) + 1, 2, EMBEDDING_WIDTH), np.float32)
    lookups = []
    for feature_type, hashes in enumerate((tokens.wholes, tokens.ngrams)):
        slots = hashes >> (32 - SLOT_BITS)
        known_indices = np.flatnonzero(vocabulary.take(slots) == hashes)
        word_ids = (
            np.searchsorted(tokens.first_ngrams, known_indices, "right") - 1
            if feature_type
            else known_indices
        )
        for dim, values in enumerate(embeddings[slots[known_indices]].T):
            sums[:, feature_type, dim] = np.bincount(word_ids, values, len(sums))
        lookups.append((slots[known_indices], word_ids))
    vectors = np.tanh(sums).reshape(len(sums), -1)

    def update_embeddings(deltas: np.ndarray) -> None:
        deltas = (deltas * (1 - vectors**2)).reshape(sums.shape)
        for feature_type, (slots, word_ids) in enumerate(lookups):
            np.add.at(embeddings, slots, deltas[word_ids, feature_type])

    return vectors, update_embeddings


def score_texts(
    weights: Weights, tokens: TokenisedBatch, window: int, stride: int
) -> np.ndarray:
    """Return the maximum toxicity probability over each text's windows, or 0 if it has none."""
    windows, window_offsets = tokens.windows(window, stride)
    logits = _compute_logits(weights, embed(tokens, weights)[0], windows)
    return sigmoid(
        np.array(
            [
                logits[start:end].max(initial=-np.inf)
                for start, end in pairwise(window_offsets)
            ],
            float,
        )
    )


def _compute_logits(
    weights: Weights, vectors: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    logits = np.empty(windows.shape[1], np.float32)
    for start in range(0, len(logits), WINDOWS_PER_PASS):
        batch = windows[:, start : start + WINDOWS_PER_PASS]
        logits[start : start + WINDOWS_PER_PASS], _ = forward(
            weights, vectors.take(batch, axis=0), batch >= 0
        )
    return logits


def _rotate_windows(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply a random circular shift to each window, so that words at the edges of a text carry equal weight."""
    lengths = (windows >= 0).sum(axis=0)
    positions = (np.arange(len(windows))[:, None] + rng.integers(lengths)) % lengths
    return np.where(windows >= 0, np.take_along_axis(windows, positions, axis=0), -1)


def _drop_near_duplicates(texts: Sequence[str]) -> list[str]:
    return list(
        {
            shingle_hashes(text, DEDUP_SHINGLE_WORDS).min(): text for text in texts
        }.values()
    )


def _initialise_embeddings(
    texts_by_class: Sequence[Sequence[str]], normaliser: TextNormaliser
) -> tuple[np.ndarray, np.ndarray]:
    """Return each slot's feature hash, and embeddings initialised from the toxic-to-clean log frequency ratio.

    A label covers hundreds of words, of which only two or three matter. This initialisation lets the network find them
    within a few dozen steps instead of overfitting to the others.
    """
    doc_freqs = np.zeros((2, 1 << COUNT_BITS), np.float32)
    hashes = np.zeros(1 << COUNT_BITS, np.uint32)
    for class_freqs, texts in zip(doc_freqs, texts_by_class):
        for text in texts:
            tokens = TokenisedBatch(normaliser([text]))
            features = np.concatenate([tokens.wholes, tokens.ngrams])
            buckets = (features >> (32 - COUNT_BITS)).astype(np.intp)
            class_freqs[buckets] += 1
            hashes[buckets] = features
    repeated_buckets = np.flatnonzero(doc_freqs.sum(axis=0) > 1)
    doc_freqs = doc_freqs[:, repeated_buckets]
    hashes = hashes[repeated_buckets]
    class_counts = np.float32([[len(texts)] for texts in texts_by_class])
    expected = doc_freqs.sum(axis=0) * class_counts / max(class_counts.sum(), 1)
    llr = (doc_freqs * np.log((doc_freqs + 1e-9) / (expected + 1e-9))).sum(axis=0)
    clean_log_probs, toxic_log_probs = np.log((doc_freqs + 0.5) / (class_counts + 1))
    initial_values = np.where(
        llr >= SIGNIFICANT, np.maximum(toxic_log_probs - clean_log_probs - 1, 0) / 5, 0
    )

    top_features = np.flatnonzero(llr >= TELLING)
    top_features = top_features[np.argsort(-llr[top_features], kind="stable")]
    slots, first_indices = np.unique(
        hashes[top_features] >> (32 - SLOT_BITS), return_index=True
    )
    vocabulary = np.zeros(1 << SLOT_BITS, np.uint32)
    embeddings = np.zeros((len(vocabulary), EMBEDDING_WIDTH), np.float32)
    vocabulary[slots], embeddings[slots, 0] = (
        hashes[top_features[first_indices]],
        initial_values[top_features[first_indices]],
    )
    return vocabulary, embeddings
