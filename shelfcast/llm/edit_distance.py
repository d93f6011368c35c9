"""Approximate string matching using Myers' bit-parallel edit distance algorithm (1999)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np

Bits = TypeVar("Bits", int, np.ndarray)

WORD_BITS = 64


def iter_edit_distances(match_masks: Iterable[Bits], length: Bits) -> Iterator[Bits]:
    """For each text position, yield the minimum edit distance between the pattern and any substring ending there.

    ``match_masks`` has one bitmask per text character, marking the pattern positions it matches. Python integers allow
    any pattern ``length``; unsigned arrays vectorise the search over many patterns of up to 64 characters.
    """
    high_bit = length - 1
    all_ones = ((1 << high_bit) - 1) << 1 | 1
    vert_pos = all_ones
    vert_neg = all_ones ^ all_ones
    distance = length
    for mask in match_masks:
        diag_zero = (((mask & vert_pos) + vert_pos) ^ vert_pos) | mask | vert_neg
        horiz_pos = vert_neg | ((diag_zero | vert_pos) ^ all_ones)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos >> high_bit & 1) - (horiz_neg >> high_bit & 1)
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ((diag_zero | horiz_pos) ^ all_ones)) & all_ones
        vert_neg = horiz_pos & diag_zero & all_ones
        yield distance


def find_best_match(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int, int]:
    """Return the (distance, start, end) of the substring that best matches the pattern. The text must be non-empty.

    Ties are broken by earliest end position, then by shortest length.
    """
    distance, end = _find_best_match_end(pattern, text)
    _, length = _find_best_match_end(
        pattern[::-1], text[max(end - len(pattern) - distance, 0) : end][::-1]
    )
    return distance, end - length, end


def _find_best_match_end(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    masks = defaultdict(int)
    for position, code in enumerate(pattern):
        masks[code] |= 1 << position
    return min(
        zip(
            iter_edit_distances(map(masks.__getitem__, text), len(pattern)),
            range(1, len(text) + 1),
        )
    )
