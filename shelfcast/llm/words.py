"""Blocks of texts as flat arrays of UTF-8 bytes, for the operators that work on words inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.session import register_pickle_by_value

# An odd multiplier that carries a hash's low bits into its high ones.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Texts = pa.Array | pa.ChunkedArray
LanguageKernel = Callable[[str, pa.Table], Mapping[str, object]]


class TextBuffer(NamedTuple):
    """Texts end to end: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> TextBuffer:
        """The bytes of a string or binary array. Null is the empty text."""
        texts = pa.chunked_array(
            texts.cast(pa.large_binary()).fill_null(b"")
        ).combine_chunks()
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def texts(self) -> pa.Array:
        """The same bytes as a binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def firsts(self) -> np.ndarray:
        """Where the texts that are not empty begin."""
        return self.offsets[:-1][np.diff(self.offsets) > 0]

    def run_starts(self, inside: np.ndarray) -> np.ndarray:
        """Whether each byte begins a run of bytes that are ``inside``. No run reaches into the next text."""
        begins = inside & ~np.roll(inside, 1)
        firsts = self.firsts()
        begins[firsts] = inside[firsts]
        return begins


class WordSpans(NamedTuple):
    """The words of some texts in order: word ``i`` is ``data[starts[i]:ends[i]]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, separators: bytes) -> WordSpans:
        """The runs between ``separators``, with A to Z in lower case."""
        inside = ~is_one_of(texts.data, separators)
        begins = texts.run_starts(inside)
        closes = inside & np.roll(begins | ~inside, -1)
        padded = np.frombuffer(texts.data.tobytes().lower() + bytes(8), np.uint8)
        return cls(padded, np.flatnonzero(begins), np.flatnonzero(closes) + 1)

    def before(self, offsets: np.ndarray) -> np.ndarray:
        """How many words begin before each byte offset."""
        return np.searchsorted(self.starts, offsets)

    def take(self, places: np.ndarray) -> pa.Array:
        """The words at some places, as a binary array."""
        with_gaps = TextBuffer(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return with_gaps.texts().take(2 * places)

    def joined(self, firsts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """For each of the ``firsts``, that many words from it with single spaces between them."""
        bounds = lengths_to_offsets(lengths)
        places = np.arange(bounds[-1]) + np.repeat(firsts - bounds[:-1], lengths)
        phrases = pa.LargeListArray.from_arrays(bounds, self.take(places))
        return pc.binary_join(phrases, pa.scalar(b" ", pa.large_binary()))

    def rough_hashes(self, seed: int) -> np.ndarray:
        """A hash of each word's length and its first and last eight bytes, for uses that a collision only slows."""
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        unused = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        head = eights[self.starts] << unused
        tail = eights[np.maximum(self.ends - 8, self.starts)] << unused
        return mix_hashes(
            mix_hashes(head + np.uint64(seed)) + tail + lengths.astype(np.uint64)
        )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Let all bits of each hash depend on all others."""
    hashes = (hashes ^ hashes >> 32) * HASH_MULTIPLIER
    return hashes ^ hashes >> 32


def is_one_of(data: np.ndarray, members: bytes) -> np.ndarray:
    """Whether each byte is among the ``members``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(code in members for code in range(256))), bool
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths begin when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_binary_array(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each value of a binary array, the same in every task."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, texts.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(texts),
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Whole rows in order, regrouped so that the ``text`` of each group has about that many bytes."""
    held, size = [], 0
    for batch in batches:
        start = 0
        totals = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        )
        while (
            end := np.searchsorted(totals, totals[start] + block_bytes - size)
        ) <= len(batch):
            yield pa.Table.from_batches([*held, batch[start:end]])
            held, size, start = [], 0, end
        held.append(batch[start:])
        size += totals[-1] - totals[start]
    if size:
        yield pa.Table.from_batches(held)


def map_by_language(
    rows: DataFrame, kernel: LanguageKernel, result: str, block_bytes: int
) -> DataFrame:
    """Call ``kernel`` on the rows of each ``lang`` in each block, where they lie, and stack the columns it returns.

    The result has ``lang`` and the columns that ``result`` declares. No call sees more than one block of ``text``.
    """
    register_pickle_by_value()
    schema = StructType.fromDDL(f"lang string, {result}")
    arrow_schema = to_arrow_schema(schema)

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, block_bytes):
            languages = block["lang"].combine_chunks().dictionary_encode()
            block = block.take(pc.array_sort_indices(languages.indices))
            for lang, (start, end) in zip(
                languages.dictionary,
                pairwise(lengths_to_offsets(np.bincount(languages.indices))),
            ):
                found = pa.table(kernel(lang.as_py(), block[start:end]))
                yield from found.add_column(
                    0, "lang", pa.repeat(lang, len(found))
                ).cast(arrow_schema).to_batches()

    return rows.mapInArrow(of_partition, schema)
