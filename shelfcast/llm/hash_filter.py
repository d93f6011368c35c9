"""A size-bounded Bloom filter that drops most non-matching rows before they are shuffled for an exact check."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
)

from shelfcast.session import register_pickle_by_value

# Each key sets four bits in one 64-bit word. These hash shifts select the bits; the remaining hash selects the word.
BIT_SHIFTS, WORD_SHIFT = (0, 6, 12, 18), 24
KEYS_PER_WORD = 4
# Cap the filter at 128 MB, since it is collected to the driver and broadcast.
MAX_WORDS = 1 << 24


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter with no false negatives and a false positive rate of about 0.5%.

    Above roughly 70 million keys the size is capped and the false positive rate rises. This affects performance but
    not correctness, because callers apply an exact check afterwards.
    """

    words: Broadcast
    keys: int

    @classmethod
    def of(cls, hashes: DataFrame) -> BloomFilter:
        """Build a filter from a single-column DataFrame of 64-bit hashes, combining bits before the shuffle."""
        key, num_keys = hashes[0], hashes.count()
        words = np.zeros(min(num_keys // KEYS_PER_WORD + 1, MAX_WORDS), np.int64)
        bit_positions = (
            shiftright(key, shift).bitwiseAND(63).cast("int") for shift in BIT_SHIFTS
        )
        masks = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        )
        word_idx = (
            (shiftrightunsigned(key, WORD_SHIFT) % len(words)).cast("int").alias("word")
        )
        word_masks = (
            hashes.groupBy(word_idx)
            .agg(bit_or(functools.reduce(type(key).bitwiseOR, masks)).alias("bits"))
            .toArrow()
        )
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(
            hashes.sparkSession.sparkContext.broadcast(words.view(np.uint64)), num_keys
        )

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that the filter might contain, for use inside a task."""
        words, hashes = self.words.value, hashes.view(np.uint64)
        masks = functools.reduce(
            np.bitwise_or,
            (np.uint64(1) << (hashes >> shift & 63) for shift in BIT_SHIFTS),
        )
        return words[(hashes >> WORD_SHIFT) % len(words)] & masks == masks

    def passes(self, hashes: Column) -> Column:
        """Return a boolean column that is true where the filter might contain the hash."""
        register_pickle_by_value()

        @arrow_udf("boolean")
        def might_contain(batch: pa.Array) -> pa.Array:
            return pa.array(self.holds(batch.to_numpy()))

        return might_contain(hashes)
