"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfcast.features.stage import Stage
from shelfcast.llm.characters import (
    NormalisedTexts,
    TextNormaliser,
    Kernel,
    map_texts,
    ngram_hashes,
    batch_texts,
)
from shelfcast.session import register_pickle_by_value

UNDETERMINED = "und"
# Size limit for the matrix that is collected to the driver and broadcast (128 MB).
MAX_CELLS = 1 << 25


@dataclass(eq=False)
class LanguageIdentifier(Stage, Estimator):
    """Fit per-language frequencies of n-grams of 1 to ``longest`` characters, hashed into ``2 ** hash_bits`` buckets.

    Case, digits and punctuation are ignored. Training uses the full text of every row with a ``label`` and at least one
    letter, including duplicates; other rows and columns are ignored. Counts are pre-aggregated within each task, so a
    dominant language does not skew the shuffle.
    """

    text: str = "text"
    label: str = "lang"
    longest: int = 4
    hash_bits: int = 17
    smoothing: float = 0.5

    def _fit(self, documents: DataFrame) -> LanguageModel:
        rows = documents.select(
            col(self.label).cast("string").alias("language"),
            col(self.text).alias("text"),
        )
        rows = rows.filter(col("language").isNotNull() & has_letter(col("text")))
        max_languages = MAX_CELLS >> self.hash_bits
        doc_counts = dict(
            sorted(rows.groupBy("language").count().take(max_languages + 1))
        )
        if len(doc_counts) > max_languages:
            raise ValueError(
                f"more than {max_languages} languages; lower hash_bits or check the column {self.label}"
            )

        counts = self._counts(rows, list(doc_counts))
        log_probs = np.log(
            (counts + self.smoothing) / (counts + self.smoothing).sum(axis=0)
        ).astype(np.float32)
        log_priors = np.log(
            np.array(list(doc_counts.values()), float)
            / max(sum(doc_counts.values()), 1)
        )
        return LanguageModel(
            self,
            list(doc_counts),
            log_priors,
            log_probs,
            (counts * log_probs).sum(0) / counts.sum(0),
        )

    def _counts(self, rows: DataFrame, languages: Sequence[str]) -> np.ndarray:
        """Return the n-gram count matrix, with one row per hash bucket and one column per language."""
        register_pickle_by_value()
        longest, hash_bits = self.longest, self.hash_bits

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            normalise = TextNormaliser(digits=False)
            totals = defaultdict(lambda: np.zeros(1 << hash_bits, np.int64))
            for batch in batches:
                features = (
                    row
                    for texts in batch_texts(batch["text"])
                    for row in count_hashed_ngrams(normalise(texts), longest, hash_bits)
                )
                for language, (buckets, counts) in zip(
                    batch["language"].to_pylist(), features
                ):
                    totals[language][buckets] += counts
            for language, total in totals.items():
                nonzero = np.flatnonzero(total)
                yield pa.record_batch(
                    {
                        "cell": nonzero * len(languages) + languages.index(language),
                        "n": total[nonzero],
                    }
                )

        cells = (
            rows.mapInArrow(aggregate_partition, "cell long, n long")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        matrix = np.zeros((1 << hash_bits, len(languages)))
        matrix.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
        return matrix


@dataclass(eq=False)
class LanguageModel(Stage, Model):
    """Add the most likely language of each full text as ``lang_pred`` and its probability as ``score``.

    Existing columns with those names are overwritten; all rows and other columns are preserved. Ties go to the language
    that sorts first. Null texts and texts without letters get ``und`` and 0, as do all texts if the model is empty.
    """

    spec: LanguageIdentifier
    languages: Sequence[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    typical: np.ndarray

    def keep(
        self,
        documents: DataFrame,
        min_score: float = 0.65,
        languages: Sequence[str] | None = None,
        min_likeness: float = 0.5,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` (default: all trained) with a score >= ``min_score``.

        The score is only relative to the trained languages, so a text must also reach ``min_likeness`` for its
        predicted language. Likeness is the mean log-likelihood per n-gram, scaled so that random n-grams score 0 and
        the language's training texts score 1. Unknown scripts and gibberish score near 0. Rows are returned unchanged.
        """
        prediction = self._best(documents)
        is_allowed = prediction["lang_pred"].isin(
            list(self.languages if languages is None else languages)
        )
        return documents.filter(
            is_allowed
            & (prediction["score"] >= min_score)
            & (prediction["likeness"] >= min_likeness)
        )

    def _transform(self, documents: DataFrame) -> DataFrame:
        prediction = self._best(documents)
        return documents.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )

    def _best(self, documents: DataFrame) -> dict[str, Column]:
        if not self.languages:
            return {
                "lang_pred": lit(UNDETERMINED),
                "score": lit(0.0),
                "likeness": lit(0.0),
            }
        broadcast_matrix = documents.sparkSession.sparkContext.broadcast(
            self.log_likelihoods
        )
        languages = self.languages
        log_priors = self.log_priors
        longest = self.spec.longest
        hash_bits = self.spec.hash_bits
        random_mean = self.log_likelihoods.mean(axis=0, dtype=float)
        training_mean = self.typical

        def create_kernel() -> Kernel:
            normalise = TextNormaliser(digits=False)
            matrix = broadcast_matrix.value

            def predict_batch(texts: list[str]) -> list[tuple[str, float, float]]:
                features = count_hashed_ngrams(normalise(texts), longest, hash_bits)
                log_likelihoods = np.array(
                    [
                        counts @ matrix.take(buckets, axis=0)
                        for buckets, counts in features
                    ]
                )
                log_joint = log_likelihoods + log_priors
                num_ngrams = np.array([[counts.sum()] for _, counts in features])
                best_indices = log_joint.argmax(axis=1)
                likeness = (log_likelihoods / num_ngrams - random_mean) / (
                    training_mean - random_mean
                )
                # Each character is counted once per n-gram length, so scale down to avoid overconfident scores.
                odds = np.exp(
                    (log_joint - log_joint.max(axis=1, keepdims=True)) / longest
                )
                return [
                    (languages[i], 1 / total, row[i])
                    for i, total, row in zip(best_indices, odds.sum(axis=1), likeness)
                ]

            return predict_batch

        text = col(self.spec.text)
        prediction = map_texts(
            text,
            "struct<language: string, score: double, likeness: double>",
            create_kernel,
        )
        return {
            "lang_pred": when(has_letter(text), prediction["language"]).otherwise(
                UNDETERMINED
            ),
            "score": when(has_letter(text), prediction["score"]).otherwise(0.0),
            "likeness": prediction["likeness"],
        }


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter in any script."""
    return text.rlike(r"\p{L}")


def count_hashed_ngrams(
    texts: NormalisedTexts, longest: int, hash_bits: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return sparse n-gram counts for a batch of texts, as one (distinct buckets, counts) pair per text."""
    row_offsets = np.arange(len(texts.bounds)) << hash_bits
    row_offsets = row_offsets.astype(
        np.promote_types(np.min_scalar_type(row_offsets[-1]), np.uint32)
    )
    char_row_offsets, cells = np.repeat(row_offsets[:-1], np.diff(texts.bounds)), []
    for shift, hashes in enumerate(ngram_hashes(texts.codes, longest)):
        ngram_row_offsets = char_row_offsets[: len(hashes)]
        cells.append(
            (ngram_row_offsets | hashes >> (32 - hash_bits))[
                ngram_row_offsets == char_row_offsets[shift:]
            ]
        )
    cells, counts = np.unique(np.concatenate(cells), return_counts=True)
    buckets = (cells & ((1 << hash_bits) - 1)).astype(np.intp)
    return [
        (buckets[start:end], counts[start:end])
        for start, end in pairwise(np.searchsorted(cells, row_offsets))
    ]
