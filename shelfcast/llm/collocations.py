"""Mine collocations by counting phrases over a prefix-free parse of the corpus (Boucher et al. 2019)."""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    octet_length,
    replace,
    sequence,
    split,
)

from shelfcast.llm.expressions import top_n_per_group, floor_ratio, make_struct
from shelfcast.llm.hash_filter import BloomFilter
from shelfcast.llm.language import UNDETERMINED
from shelfcast.llm.words import (
    TextBuffer,
    WordSpans,
    is_one_of,
    map_by_language,
    mix_hashes,
)
from shelfcast.operators.columns import alias_columns, union_by_name
from shelfcast.operators.joins import salted_join
from shelfcast.sources.folders import materialize

PIECE_ENDS, BLANKS = b".,;:!?\n\v\f\r", b" \t"
BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class CollocationMiner:
    """Find the phrases of 2 to ``max_words`` words that occur at least ``min_count`` times, per language.

    ASCII letters are lowercased. Text is split into segments on ``.,;:!?`` and line breaks, then into words on spaces
    and tabs. Phrases never cross a segment boundary. Overlapping occurrences are all counted.

    Segments are split by content-defined chunking: a chunk starts wherever the hash of a window of ``max_words - 1``
    words is divisible by ``trigger_spacing``, and adjacent chunks overlap by that window. A repeated passage therefore
    yields the same chunks wherever it occurs, so chunks are deduplicated and weighted by frequency. Each phrase is
    counted in the chunk that owns its first word; words in an overlap are owned by the later chunk.

    Texts are never truncated, and duplicate rows are all counted. Null text is treated as empty and a null language
    as ``und``. Other columns are ignored, and empty input returns an empty DataFrame.
    """

    min_count: int = 100
    max_words: int = 5
    contained_percent: int = 100
    score_scale: int = 1000
    trigger_spacing: int = 8
    text: str = "text"
    language: str = "lang"

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1 or self.trigger_spacing < 1:
            raise ValueError(
                "max_words must be at least 2, and min_count and trigger_spacing at least 1"
            )

    def mine(self, documents: DataFrame, top: int = 2000) -> DataFrame:
        """Return the ``top`` highest-scoring phrases for each language.

        The output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. ``a`` is the
        phrase count and ``n`` the language's total word count. Each two-way split of a phrase has left and right
        counts ``l`` and ``r``, and the exact score ``floor(score_scale * a * n / (l * r))``. The lowest-scoring split
        is used, with ties going to the earliest. A phrase is dropped if a longer one accounts for at least
        ``contained_percent`` percent of its occurrences. Phrases are ranked by descending score, then descending
        count, then byte order.
        """
        dictionary = materialize(self.dictionary(documents), "chunks")
        phrases = self.frequent_phrases(dictionary)
        splits = _enumerate_splits(phrases)
        subphrases = splits.select(
            "lang", explode(array("left", "right")).alias("phrase"), "a"
        )
        max_parent_counts = subphrases.groupBy("lang", "phrase").agg(
            F.max("a").alias("longer")
        )
        splits = splits.join(max_parent_counts, ["lang", "phrase"], "left")
        splits = splits.filter(
            isnull("longer") | (100 * col("longer") < self.contained_percent * col("a"))
        )

        # Each phrase accounts for at least min_count occurrences of its subphrases and of its language's words,
        # which bounds the number of rows per join key.
        max_rows = (col("count") / self.min_count * self.max_words).alias("rows")
        for side, count_col in (("left", "l"), ("right", "r")):
            counts = phrases.select(
                "lang",
                col("phrase").alias(side),
                col("count").alias(count_col),
                max_rows,
            )
            splits = salted_join(splits, counts, ["lang", side], "rows")
        totals = dictionary.groupBy("lang").agg(
            F.sum(col("owned") * col("frequency")).alias("count")
        )
        splits = salted_join(
            splits,
            totals.select("lang", col("count").alias("n"), max_rows),
            ["lang"],
            "rows",
        )

        score = floor_ratio(
            [lit(self.score_scale), col("a"), col("n")], [col("l"), col("r")]
        )
        splits = splits.withColumn(
            "cut", make_struct(score=score, k=col("k"), l=col("l"), r=col("r"))
        )
        scored = (
            splits.groupBy("lang", "phrase", "a", "n")
            .agg(F.min("cut").alias("cut"))
            .select("*", "cut.*")
        )
        ranked = top_n_per_group(
            scored, ["lang"], [desc("score"), desc("a"), asc("phrase")], top
        )
        return ranked.select(
            "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
        )

    def dictionary(self, documents: DataFrame) -> DataFrame:
        """Build the dictionary of distinct chunks by ``lang`` and ``text``.

        Each chunk has its ``frequency``, its word count (``words``) and the number of words it owns (``owned``).
        """
        language = coalesce(col(self.language).cast("string"), lit(UNDETERMINED))
        texts = documents.select(
            *alias_columns({"lang": language, "text": col(self.text)})
        )
        kernel = partial(parse, window=self.max_words - 1, spacing=self.trigger_spacing)
        chunks = map_by_language(
            texts, kernel, "text binary, owned long, frequency long", BLOCK_BYTES
        )
        chunks = chunks.groupBy("lang", "text", "owned").agg(
            F.sum("frequency").alias("frequency")
        )
        n_spaces = octet_length("text") - octet_length(
            replace(col("text").cast("string"), lit(" "))
        )
        return chunks.withColumn("words", n_spaces + 1)

    def frequent_phrases(self, dictionary: DataFrame) -> DataFrame:
        """Return ``words`` and ``count`` for each ``phrase`` occurring at least ``min_count`` times, unigrams included.

        Phrases are counted one length at a time with Apriori pruning. An n-gram is at most as frequent as its rarest
        subphrase, so it is shuffled only if a Bloom filter reports that both of its (n-1)-grams may be frequent.
        """
        results, shorter = [], None
        for n_words in range(1, self.max_words + 1):
            kernel = partial(count_phrases, size=n_words, shorter=shorter)
            chunks = dictionary.filter(col("words") >= n_words).drop("words")
            counts = map_by_language(
                chunks, kernel, "text binary, count long", BLOCK_BYTES
            )
            counts = counts.groupBy("lang", "text").agg(F.sum("count").alias("count"))
            frequent = materialize(
                counts.filter(col("count") >= self.min_count), "frequent-phrases"
            )
            results.append(frequent.withColumn("words", lit(n_words)))
            if n_words == self.max_words or frequent.isEmpty():
                break
            kernel = partial(_hash_phrases, size=n_words)
            shorter = BloomFilter.of(
                map_by_language(frequent, kernel, "hash long", BLOCK_BYTES).select(
                    "hash"
                )
            )
        return union_by_name(results).select(
            "lang", col("text").cast("string").alias("phrase"), "words", "count"
        )


def parse(
    lang: str, documents: pa.Table, window: int, spacing: int
) -> dict[str, object]:
    """Split texts into chunks and count the distinct ones. Chunks in a segment overlap by ``window`` words."""
    texts = TextBuffer.of(documents["text"])
    words = WordSpans.of(texts, PIECE_ENDS + BLANKS)
    is_boundary = np.zeros(len(words.starts) + 1, bool)
    is_boundary[words.before(texts.offsets)] = is_boundary[
        words.before(np.flatnonzero(is_one_of(texts.data, PIECE_ENDS)))
    ] = True
    segment_bounds = np.flatnonzero(is_boundary)
    segment_ends = np.repeat(segment_bounds[1:], np.diff(segment_bounds))

    triggers = np.flatnonzero(_hash_windows(words, lang, window) % spacing == 0)
    is_boundary[triggers[triggers + window < segment_ends[triggers]]] = True
    bounds = np.flatnonzero(is_boundary)
    starts = bounds[:-1]
    ends = np.minimum(bounds[1:] + window, segment_ends[bounds[:-1]])
    chunks = pa.table(
        {"text": words.joined(starts, ends - starts), "owned": np.diff(bounds)}
    )
    chunks = chunks.group_by(["text", "owned"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return {
        "text": chunks["text"],
        "owned": chunks["owned"],
        "frequency": chunks["count_all"],
    }


def count_phrases(
    lang: str, chunks: pa.Table, size: int, shorter: BloomFilter | None
) -> dict[str, object]:
    """Count the phrases of ``size`` words owned by ``chunks``, weighted by chunk frequency.

    If the Bloom filter ``shorter`` is given, both of a phrase's subphrases of ``size - 1`` words must pass it.
    """
    texts = TextBuffer.of(chunks["text"])
    words = WordSpans.of(texts, b" ")
    bounds = words.before(texts.offsets)
    chunk_ids = np.repeat(np.arange(len(chunks)), np.diff(bounds))
    start_limits = np.minimum(
        bounds[:-1] + chunks["owned"].to_numpy(), bounds[1:] - size + 1
    )
    starts = np.flatnonzero(np.arange(len(chunk_ids)) < start_limits[chunk_ids])
    if shorter:
        maybe_frequent = shorter.holds(_hash_windows(words, lang, size - 1))
        starts = starts[maybe_frequent[starts] & maybe_frequent[starts + 1]]
    phrases = words.joined(starts, np.full(len(starts), size)).dictionary_encode()
    counts = np.zeros(len(phrases.dictionary), np.int64)
    np.add.at(
        counts,
        phrases.indices.to_numpy(),
        chunks["frequency"].to_numpy()[chunk_ids[starts]],
    )
    return {"text": phrases.dictionary, "count": counts}


def _hash_phrases(lang: str, phrases: pa.Table, size: int) -> dict[str, object]:
    return {
        "hash": _hash_windows(
            WordSpans.of(TextBuffer.of(phrases["text"]), b" "), lang, size
        ).view(np.int64)[::size]
    }


def _hash_windows(words: WordSpans, lang: str, size: int) -> np.ndarray:
    """Hash every full sliding window of ``size`` words."""
    hashes = word_hashes = words.rough_hashes(zlib.crc32(lang.encode()))
    for offset in range(1, size):
        hashes = mix_hashes(hashes[:-1]) + word_hashes[offset:]
    return hashes


def _enumerate_splits(phrases: DataFrame) -> DataFrame:
    """Return one row for each way to split a phrase after ``k`` words into ``left`` and ``right`` subphrases."""
    k, words = col("k"), split("phrase", " ")
    splits = phrases.filter(col("words") > 1).withColumn(
        "k", explode(sequence(lit(1), col("words") - 1))
    )
    left = F.slice(words, 1, k)
    right = F.slice(words, k + 1, col("words"))
    columns = {
        "a": col("count"),
        "left": array_join(left, " "),
        "right": array_join(right, " "),
    }
    return splits.select("lang", "phrase", "k", *alias_columns(columns))
