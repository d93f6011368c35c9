"""Text batches as NumPy arrays of code points, for character-level operators that run inside a task."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfcast.session import register_pickle_by_value

SPACE = ord(" ")
# Letters and digits are all in the first four Unicode planes; cased letters and diacritics are in the first two.
LETTERS_END, CASES_END = 0x40000, 0x20000
COMBINING_MARKS = np.array(
    [code for code in range(CASES_END) if unicodedata.category(chr(code))[0] == "M"]
)

# Odd hash multipliers: the first mixes in each character, the second propagates low bits into the high bits.
CHARACTER_MIX = np.uint32(0x01000193)
BIT_MIX = np.uint32(0x9E3779B1)

# Small enough for a batch's arrays to fit in the CPU cache.
CHARACTERS_PER_GROUP = 1 << 16

Kernel = Callable[[list[str]], Sequence[object]]


class NormalisedTexts(NamedTuple):
    """Concatenated texts, each normalised to lowercase words separated and surrounded by single spaces.

    Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``. ``origins`` holds each code point's index before normalisation.
    """

    codes: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    def original_offset(self, text_index: int, position: int) -> int:
        """Map a position in ``codes`` to its code point offset in the original text."""
        return int(self.origins[position] - self.origins[self.bounds[text_index]]) - 1


class TextNormaliser:
    """Lowercase texts, keeping letters, combining marks and optionally digits; other characters separate words."""

    def __init__(self, digits: bool) -> None:
        codes = np.arange(LETTERS_END, dtype=np.uint32)
        characters = codes.view("U1")
        is_word_char = (
            np.strings.isalnum(characters) if digits else np.strings.isalpha(characters)
        )
        is_word_char[COMBINING_MARKS] = True
        self._table = np.where(is_word_char, codes, SPACE)
        uppercase_codes = np.flatnonzero(
            is_word_char[:CASES_END] & np.strings.istitle(characters[:CASES_END])
        )
        self._table[uppercase_codes] = [
            ord(chr(code).lower()[0]) for code in uppercase_codes
        ]

    def __call__(self, texts: Sequence[str]) -> NormalisedTexts:
        starts = np.cumsum([0, *(len(text) + 2 for text in texts)])
        joined = "".join(f" {text} " for text in texts)
        codes = self._table.take(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), mode="clip"
        )
        is_word_char = codes != SPACE
        keep_mask = is_word_char | np.roll(is_word_char, 1)
        keep_mask[starts[:-1]] = True
        origins = np.flatnonzero(keep_mask)
        return NormalisedTexts(
            codes.take(origins), np.searchsorted(origins, starts), origins
        )


def decode_code_points(codes: np.ndarray) -> str:
    """Decode an array of code points into a string."""
    return codes.astype("<u4", copy=False).tobytes().decode("utf-32-le")


def ngram_hashes(codes: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all n-grams, by position, for n from 1 to ``longest``. Callers should use the high bits."""
    hashes = np.ones(len(codes) + 1, np.uint32)
    for offset in range(longest):
        hashes = (hashes[:-1] ^ codes[offset:]) * CHARACTER_MIX
        yield hashes * BIT_MIX


def batch_texts(
    texts: pa.Array, n_chars: int = CHARACTERS_PER_GROUP
) -> Iterator[list[str]]:
    """Yield whole texts in order, in batches of about ``n_chars`` characters. Nulls become empty strings."""
    batch, size = [], 0
    for encoded in texts.cast(pa.large_binary()):
        batch.append((encoded.as_py() or b"").decode(errors="replace"))
        size += len(batch[-1]) + 2
        if size >= n_chars:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def map_texts(
    text: Column,
    schema: str,
    factory: Callable[[], Kernel],
    n_chars: int = CHARACTERS_PER_GROUP,
) -> Column:
    """Apply a kernel to ``text`` in an Arrow UDF, returning one value of the DDL type ``schema`` per row.

    Each task calls ``factory`` once to create the kernel, then applies it to batches of about ``n_chars`` characters.
    """
    register_pickle_by_value()
    result_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def apply_kernel(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = factory()
        for texts in arrow_batches:
            yield pa.array(
                [
                    value
                    for batch in batch_texts(texts, n_chars)
                    for value in kernel(batch)
                ],
                arrow_type,
            )

    return apply_kernel(text)
