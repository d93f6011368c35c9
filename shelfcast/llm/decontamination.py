"""Detect benchmark contamination by approximate string matching with a pigeonhole filter (Wu and Manber 1992)."""

from __future__ import annotations

import math
import pickle
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    isnotnull,
    length,
    lit,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfcast.llm.characters import (
    NormalisedTexts,
    TextNormaliser,
    decode_code_points,
    batch_texts,
)
from shelfcast.llm.edit_distance import WORD_BITS, find_best_match, iter_edit_distances
from shelfcast.llm.expressions import (
    ROW_COLUMN,
    restore_input_columns,
    pack_input_columns,
)
from shelfcast.operators.columns import union_by_name
from shelfcast.operators.joins import ROWS_PER_TASK, null_safe_join, salted_join
from shelfcast.session import register_pickle_by_value
from shelfcast.sources.folders import materialize

HITS_PER_PASS = 1 << 13
CHARACTERS_PER_GROUP = 1 << 19
# A block size large enough to amortise building an index, and the per-row overhead of a list of matches.
BLOCK_BYTES, ROW_BYTES = 64 << 20, 64
# Sections compare code points modulo this value. Collisions can underestimate a distance but never overestimate it.
CHARACTER_CLASSES = 61


@dataclass(frozen=True)
class BenchmarkSearch:
    """Finds every benchmark item that matches a substring of a document within ``error_rate`` edits per character.

    Both sides are normalised to lower-case alphanumeric words separated by single spaces. An item that allows k edits
    is split into k + 1 seeds, at least one of which must match exactly; the edit distance is verified around each hit.
    Every item with a letter or digit is searched, however short; other items, including nulls, never match. Duplicate
    items count once.

    Up to ``shard_characters`` of items, measured in UTF-8 bytes, are compressed and broadcast, so the texts are scanned
    once with no shuffle. A task buffers one block of texts and indexes about ``index_characters`` of items at a time,
    so its memory doesn't grow with the number of indexes. Each additional shard rescans the texts and materializes
    only its matches, which are all joined back to the documents in a single salted join.
    """

    error_rate: float = 0.1
    shard_characters: int = 256_000_000
    index_characters: int = 2_000_000
    text: str = "text"
    item_id: str = "item_id"
    item_text: str = "text"

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1:
            raise ValueError("error_rate must be at least 0 and below 1")

    def mark(self, documents: DataFrame, items: DataFrame) -> DataFrame:
        """Add a ``matches`` array with each match's ``distance``, ``item_id``, ``start``, ``end`` and ``length``.

        Matches are sorted by ascending distance. The span locates the item's best occurrence (the first on ties) in
        code points of the original text. The length is the item's normalised length, which helps distinguish leakage
        from short chance matches. An existing ``matches`` column is replaced; all rows and other columns are preserved.
        Texts are never truncated. The array is empty if the text is null or empty, or if there are no items.
        """
        return restore_input_columns(
            self._searched(documents, items), {"matches": array_sort("matches")}
        )

    def clean(self, documents: DataFrame, items: DataFrame) -> DataFrame:
        """Return the rows that match no benchmark item, unchanged."""
        return restore_input_columns(
            self._searched(documents, items).where(F.size("matches") == 0), {}
        )

    def _searched(self, documents: DataFrame, items: DataFrame) -> DataFrame:
        items = items.select(
            col(self.item_id).alias("id"), col(self.item_text).alias("text")
        )
        items = items.where(length("text") > 0).distinct()
        (total_bytes,) = items.agg(F.sum(octet_length("text"))).first()
        num_shards = math.ceil((total_bytes or 1) / self.shard_characters)
        shard_id = pmod(xxhash64("id", "text"), lit(num_shards))

        df = pack_input_columns(
            documents,
            {"matches": self._matches(col(self.text), items.where(shard_id == 0))},
        )
        if num_shards == 1:
            return df
        matches = self._finds(
            documents, [items.where(shard_id == i) for i in range(1, num_shards)]
        )
        df = salted_join(
            df.withColumn("digest", _digest(col(ROW_COLUMN)[self.text])),
            matches,
            ["digest"],
            "count",
        )
        return df.withColumn("matches", concat("matches", coalesce("found", array())))

    def _finds(self, documents: DataFrame, shards: Sequence[DataFrame]) -> DataFrame:
        """Return the matches (``found``) and document ``count`` for each text ``digest``.

        A text without matches is included only if it has too many duplicates for one task, so the join can salt it.
        """
        text = col(self.text)

        def search_shard(shard: DataFrame) -> DataFrame:
            results = documents.select(
                _digest(text).alias("digest"), self._matches(text, shard).alias("found")
            )
            return materialize(
                results.where(F.size("found") > 0).distinct(), "shard-finds"
            )

        matches = (
            union_by_name(map(search_shard, shards))
            .groupBy("digest")
            .agg(flatten(collect_list("found")).alias("found"))
        )
        matches = null_safe_join(
            documents.groupBy(_digest(text).alias("digest")).count(),
            matches,
            ["digest"],
            "left",
        )
        return materialize(
            matches.where(isnotnull("found") | (col("count") > ROWS_PER_TASK)), "finds"
        )

    def _matches(self, text: Column, shard: DataFrame) -> Column:
        register_pickle_by_value()
        parts = _batch_by_size(
            map(tuple, shard.toLocalIterator(True)),
            lambda item: len(item[1]),
            self.index_characters,
        )
        broadcast_parts = shard.sparkSession.sparkContext.broadcast(
            [zlib.compress(pickle.dumps(part)) for part in parts]
        )
        error_rate = self.error_rate
        id_type = shard.schema["id"].dataType.simpleString()
        return_type = f"array<struct<distance: int, item_id: {id_type}, start: int, end: int, length: int>>"
        arrow_type = to_arrow_type(DataType.fromDDL(return_type))

        @arrow_udf(return_type)
        def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch_matches in search_parts(
                batches, broadcast_parts.value, error_rate
            ):
                yield pa.array(batch_matches, arrow_type)

        return find_matches(text)


def search_parts(
    batches: Iterable[pa.Array], parts: Sequence[bytes], error_rate: float
) -> Iterator[list[list[tuple]]]:
    """For each batch, yield every text's matches against the items in all compressed ``parts``.

    Only one part is indexed at a time. The part order is reversed after each block of batches, so the next block
    reuses the current index first. If there is only one part, it is indexed only once.
    """
    ordered_parts = list(parts)
    indexed_part = None
    index = None
    for block in _batch_by_size(
        batches,
        lambda texts: texts.nbytes + ROW_BYTES * len(texts),
        BLOCK_BYTES * (len(parts) > 1),
    ):
        block_matches = [[[] for _ in range(len(texts))] for texts in block]
        for part in ordered_parts:
            if part is not indexed_part:
                del index
                indexed_part = part
                index = SeedIndex(pickle.loads(zlib.decompress(part)), error_rate)
            groups = (
                group
                for texts in block
                for group in batch_texts(texts, CHARACTERS_PER_GROUP)
            )
            for text_matches, new_matches in zip(
                chain(*block_matches), chain.from_iterable(map(index.search, groups))
            ):
                text_matches.extend(new_matches)
        ordered_parts.reverse()
        yield from block_matches


class SeedIndex:
    """An index of benchmark item seeds, with two-stage verification of hits (Navarro and Baeza-Yates 1999).

    Adjacent seeds form sections that fit in a machine word. If an item has at most k edits, some section of j seeds
    has fewer than j edits, and therefore an exactly matching seed. This cheap check is vectorised over thousands of
    hits and rejects most of them; only the rest are verified against the full item.
    """

    def __init__(self, items: Sequence[tuple[object, str]], error_rate: float) -> None:
        self._fold = TextNormaliser(digits=True)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        normalised = (
            (item_id, self._fold([text]).codes[1:-1]) for item_id, text in items
        )
        self._items = [
            (item_id, codes, int(error_rate * len(codes)))
            for item_id, codes in normalised
            if len(codes)
        ]

        postings, section_masks = defaultdict(list), []
        for item_idx, (_, codes, max_edits) in enumerate(self._items):
            seed_bounds = [
                len(codes) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            seeds_per_section = max(
                WORD_BITS // math.ceil(len(codes) / (max_edits + 1)), 1
            )
            for seeds in np.array_split(
                list(pairwise(seed_bounds)),
                math.ceil((max_edits + 1) / seeds_per_section),
            ):
                section_start = seeds[0, 0]
                section = codes[section_start : seeds[-1, 1]][:WORD_BITS]
                for start, end in seeds:
                    posting = (
                        item_idx,
                        end,
                        len(section_masks),
                        end - section_start,
                        len(section),
                        len(seeds) - 1,
                    )
                    postings[decode_code_points(codes[start:end])].append(posting)
                section_masks.append(_build_match_masks(section))

        for seed_id, seed in enumerate(postings):
            self._automaton.add_word(seed, seed_id)
        self._automaton.make_automaton()
        self._sections = np.array(section_masks).ravel()
        self._uses = np.array(list(chain(*postings.values())))
        self._first_use = np.cumsum([0, *map(len, postings.values())])

    def search(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return the (distance, id, start, end, length) of every matching item for each text."""
        normalised = self._fold(texts)
        candidate_starts = defaultdict(set)
        matches = [[] for _ in texts]
        for text_idx, item_idx, start in chain.from_iterable(
            self._candidates(normalised) if self._items else ()
        ):
            candidate_starts[text_idx, item_idx].add(start)
        for (text_idx, item_idx), starts in candidate_starts.items():
            item_id, codes, max_edits = self._items[item_idx]
            intervals = _merge_intervals(
                sorted(starts),
                max_edits,
                len(codes) + max_edits,
                *normalised.bounds[text_idx : text_idx + 2],
            )
            distance, end, start = min(
                _verify_match(codes, normalised.codes, *interval)
                for interval in intervals
            )
            if distance <= max_edits:
                span = (
                    max(normalised.original_offset(text_idx, start), 0),
                    normalised.original_offset(text_idx, end - 1) + 1,
                )
                matches[text_idx].append(
                    (
                        distance,
                        item_id,
                        span[0],
                        min(span[1], len(texts[text_idx])),
                        len(codes),
                    )
                )
        return matches

    def _candidates(self, texts: NormalisedTexts) -> Iterator[list[list[int]]]:
        """Yield batches of [text index, item index, estimated start] for hits within their section's edit budget."""
        hits = chain.from_iterable(
            self._automaton.iter(decode_code_points(texts.codes))
        )
        char_classes = (texts.codes % CHARACTER_CLASSES).astype(np.uint8)
        while len(hit_batch := np.fromiter(islice(hits, 2 * HITS_PER_PASS), np.int64)):
            last_positions = hit_batch[::2]
            seed_ids = hit_batch[1::2]
            posting_ends = np.cumsum(
                self._first_use[seed_ids + 1] - self._first_use[seed_ids]
            )
            for offset in range(0, posting_ends[-1], HITS_PER_PASS):
                indices = np.arange(
                    offset, min(offset + HITS_PER_PASS, posting_ends[-1])
                )
                hit_idx = np.searchsorted(posting_ends, indices, "right")
                postings = self._uses[
                    self._first_use[seed_ids[hit_idx] + 1]
                    - posting_ends[hit_idx]
                    + indices
                ]
                ends = last_positions[hit_idx] + 1
                (
                    item_indices,
                    item_offsets,
                    section_indices,
                    section_offsets,
                    lengths,
                    max_edits,
                ) = postings.T

                starts, mask_offsets = (
                    ends - section_offsets - max_edits,
                    section_indices * CHARACTER_CLASSES,
                )
                steps = range((lengths + 2 * max_edits).max())
                match_masks = (
                    self._sections.take(
                        mask_offsets + char_classes.take(starts + step, mode="clip")
                    )
                    for step in steps
                )
                is_candidate = (
                    np.min(
                        list(
                            iter_edit_distances(match_masks, lengths.astype(np.uint64))
                        ),
                        axis=0,
                    )
                    <= max_edits
                )
                text_indices = (
                    np.searchsorted(texts.bounds, ends[is_candidate] - 1, "right") - 1
                )
                yield np.column_stack(
                    [
                        text_indices,
                        item_indices[is_candidate],
                        (ends - item_offsets)[is_candidate],
                    ]
                ).tolist()


def _batch_by_size(
    values: Iterable, size_of: Callable[..., int], min_size: int
) -> Iterator[list]:
    """Batch values in order, yielding each batch as soon as its total size reaches ``min_size``, then any remainder."""
    batch, size = [], 0
    for value in values:
        batch.append(value)
        size += size_of(value)
        if size >= min_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _build_match_masks(section: np.ndarray) -> np.ndarray:
    masks = np.zeros(CHARACTER_CLASSES, np.uint64)
    np.bitwise_or.at(
        masks,
        section % CHARACTER_CLASSES,
        1 << np.arange(len(section), dtype=np.uint64),
    )
    return masks


def _merge_intervals(
    starts: Sequence[int], before: int, after: int, low: int, high: int
) -> list[list[int]]:
    """Return intervals around sorted ``starts``, clipped to one text and merged so no character is verified twice."""
    intervals = []
    for start in starts:
        if not intervals or start - before > intervals[-1][1]:
            intervals.append([max(start - before, low), None])
        intervals[-1][1] = min(start + after, high)
    return intervals


def _verify_match(
    item: np.ndarray, codes: np.ndarray, low: int, high: int
) -> tuple[int, int, int]:
    distance, start, end = find_best_match(item.tolist(), codes[low:high].tolist())
    return distance, low + end, low + start
