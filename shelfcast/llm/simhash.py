"""Near-duplicate detection with SimHash fingerprints (Charikar 2002) and multi-index hashing (Norouzi et al. 2012)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import islice, pairwise, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    collect_list,
    count,
    explode,
    isnull,
    least,
    lit,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.characters import map_texts
from shelfcast.llm.components import add_component_min
from shelfcast.llm.expressions import (
    restore_input_columns,
    align_key_type,
    make_struct,
    pack_input_columns,
)
from shelfcast.llm.hash_filter import BloomFilter
from shelfcast.operators.columns import union_by_name
from shelfcast.operators.joins import salted_join
from shelfcast.sources.folders import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
HASHES_PER_VOTE = (1 << 16) - 1


@dataclass(frozen=True)
class SimHash:
    """Groups documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Texts are split on ASCII whitespace, with A to Z lowercased. Each shingle of ``shingle_words`` words is hashed with
    XXH64; a text with fewer words is a single shingle. A fingerprint bit is set if more than half of the hashes set
    it, so a tie gives 0. Texts are never truncated. A null text or one without words has fingerprint zero and is
    linked like any other.

    The search is exact: the result equals that of an all-pairs comparison. Empty input produces empty output.
    """

    shingle_words: int = 3
    max_distance: int = 2
    id: str = "doc_id"
    text: str = "text"

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return each row's id, its signed ``fingerprint``, and its group's smallest id as ``component_id``.

        Other columns are ignored. Duplicate rows are preserved, and sharing an id does not link rows.
        ``component_id`` is null only if all ids in the group are null.
        """
        fingerprints = self._fingerprinted(documents)
        components = self._firsts(fingerprints).select("node", "copies", "smallest")
        grouped = salted_join(
            fingerprints, materialize(components, "groups"), ["node"], "copies"
        )
        columns = {
            self.id: "identity.id",
            "fingerprint": "node",
            "component_id": "smallest.id",
        }
        return grouped.select(
            *(col(source).alias(name) for name, source in columns.items())
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep exactly one row per group, with all its columns: the one with the smallest id, nulls last.

        Ties are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept. The
        neighbour search uses only fingerprints. A bounded-size Bloom filter then selects the rows that may need to be
        dropped. Only those are shuffled, and one shuffle both deduplicates them and joins them to the keys to keep.
        """
        fingerprints = self._fingerprinted(documents)
        representatives = (
            self._firsts(fingerprints)
            .filter(col("identity") == col("smallest"))
            .select("identity")
        )
        representatives = materialize(representatives, "kept")
        counts = (
            fingerprints.groupBy("identity")
            .count()
            .join(representatives.withColumn("stays", lit(1)), "identity", "left")
        )
        duplicate_hashes = counts.filter(col("count") > zeroifnull("stays")).select(
            xxhash64("identity").alias("hash")
        )
        maybe_duplicate = BloomFilter.of(
            materialize(duplicate_hashes, "surplus")
        ).passes(xxhash64("identity"))

        packed = align_key_type(
            pack_input_columns(documents, {"identity": self._identity}),
            representatives,
            "identity",
        )
        # A semi join could be pushed below the deduplication, which would send all duplicates of a row to one task.
        deduplicated = (
            packed.filter(maybe_duplicate)
            .dropDuplicates(["identity"])
            .join(representatives, "identity")
        )
        return restore_input_columns(
            packed.filter(~maybe_duplicate).unionByName(deduplicated), {}
        )

    @property
    def _identity(self) -> Column:
        return make_struct(
            no_id=isnull(self.id), id=col(self.id), content=xxhash64(self.text)
        )

    def _fingerprinted(self, documents: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words

        def fingerprint_batch(texts: list[str]) -> list[int]:
            return [compute_fingerprint(text, shingle_words) for text in texts]

        fingerprint = map_texts(col(self.text), "long", lambda: fingerprint_batch)
        return materialize(
            documents.select(
                self._identity.alias("identity"), fingerprint.alias("node")
            ),
            "fingerprints",
        )

    def _firsts(self, rows: DataFrame) -> DataFrame:
        """Return one row per fingerprint, with its row count, smallest document key and component's smallest key."""
        distinct = rows.groupBy("node").agg(
            F.min("identity").alias("identity"), count("*").alias("copies")
        )
        distinct = materialize(distinct, "distinct-fingerprints")
        return add_component_min(
            distinct,
            find_neighbours(distinct.select("node"), self.max_distance),
            "identity",
        )


def shingle_hashes(text: str, size: int) -> np.ndarray:
    """Hash each shingle of ``size`` words. A text with fewer words is a single shingle."""
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(size, len(words))))
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )


def compute_fingerprint(text: str, shingle_words: int) -> int:
    """Return the bitwise majority vote of a text's shingle hashes as a signed integer. Ties give 0."""
    hashes = shingle_hashes(text, shingle_words)
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), HASHES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_VOTE].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def find_neighbours(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``node`` and ``neighbours`` rows covering every pair of distinct fingerprints within ``max_distance``.

    Fingerprints are split into segments, each of which keys a hash table. Two neighbours differ by at most one bit in
    some segment, so it suffices to probe that small Hamming ball and verify the candidates.

    If a bucket is larger than a fingerprint's full Hamming ball, enumerating the ball is cheaper than scanning the
    bucket. Its members are removed from the segment tables and probe their full ball instead, which bounds both the
    bucket size and the work per fingerprint.
    """
    segments = _plan_segments(max_distance)
    all_bits = range(FINGERPRINT_BITS)
    ball_size = sum(
        math.comb(FINGERPRINT_BITS, distance) for distance in range(max_distance + 1)
    )
    entries = union_by_name(_key_by_segment(fingerprints, bits) for bits, _ in segments)
    hot_buckets = (
        entries.groupBy("table", "key").count().filter(col("count") > ball_size)
    )
    hot_nodes = (
        entries.join(materialize(hot_buckets, "full-buckets"), ["table", "key"], "semi")
        .select("node")
        .distinct()
    )
    hot_nodes = materialize(hot_nodes, "crowded")
    regular_nodes = fingerprints.join(hot_nodes, "node", "anti")

    # Probe in one direction only, from the larger segment value to the smaller.
    probes = union_by_name(
        _enumerate_hamming_ball(regular_nodes, bits, radius).filter(
            col("key") <= _segment(bits)
        )
        for bits, radius in segments
    )
    segment_matches = _lookup_neighbours(
        probes,
        union_by_name(_key_by_segment(regular_nodes, bits) for bits, _ in segments),
        max_distance,
    )
    if hot_nodes.isEmpty():
        return segment_matches
    return segment_matches.union(
        _lookup_neighbours(
            _enumerate_hamming_ball(hot_nodes, all_bits, max_distance),
            _key_by_segment(fingerprints, all_bits),
            max_distance,
        )
    )


def _plan_segments(max_distance: int) -> list[tuple[range, int]]:
    """Return each segment's bit range and search radius. A pair outside every radius exceeds ``max_distance``."""
    num_segments = max_distance // 2 + 1
    boundaries = [
        FINGERPRINT_BITS * index // num_segments for index in range(num_segments + 1)
    ]
    radii = [1] * (num_segments - 1) + [max_distance % 2]
    return [
        (range(*bounds), radius) for bounds, radius in zip(pairwise(boundaries), radii)
    ]


def _segment(bits: range) -> Column:
    mask = np.uint64((1 << bits.stop) - (1 << bits.start)).view(np.int64)
    return col("node").bitwiseAND(lit(int(mask)).cast("long"))


def _key_by_segment(fingerprints: DataFrame, bits: range) -> DataFrame:
    return fingerprints.select(
        "node", lit(bits.start).alias("table"), _segment(bits).alias("key")
    )


def _enumerate_hamming_ball(
    fingerprints: DataFrame, bits: range, radius: int
) -> DataFrame:
    """Generate every key within Hamming distance ``radius`` of a segment exactly once.

    Bits are flipped in ascending order, with ``bits.stop`` as the sentinel for no flip.
    """
    bit, sentinel = col("bit"), lit(bits.stop)
    flipped = col("key").bitwiseXOR(
        call_function("shiftleft", lit(1).cast("long"), bit)
    )
    probes = _key_by_segment(fingerprints, bits).withColumn("bit", lit(bits.start - 1))
    for _ in range(radius):
        probes = probes.withColumn(
            "bit", explode(sequence(least(bit + 1, sentinel), sentinel))
        )
        probes = probes.withColumn(
            "key", when(bit < sentinel, flipped).otherwise(col("key"))
        )
    return probes.drop("bit")


def _lookup_neighbours(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    buckets = entries.groupBy("table", "key").agg(collect_list("node").alias("bucket"))
    neighbours = F.filter(
        "bucket",
        lambda candidate: bit_count(candidate.bitwiseXOR(col("node"))).between(
            1, max_distance
        ),
    )
    matches = probes.join(buckets, ["table", "key"]).select(
        "node", neighbours.alias("neighbours")
    )
    return matches.filter(F.size("neighbours") > 0)
