"""Detect and redact secrets by known patterns and sliding-window entropy, using built-in Spark functions."""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_prepend,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    instr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from shelfcast.llm.expressions import let, positions, make_struct, running


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. The full match is reported if its ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet to scan. A run of ``window`` characters is flagged if its entropy reaches ``bits`` per character."""

    kind: str
    alphabet: str
    window: int
    bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)
CHARACTER_CLASSES = (
    CharacterClass("hex_entropy", string.hexdigits, 24, 3.0),
    CharacterClass("base32_entropy", string.ascii_uppercase + string.digits, 20, 3.7),
    CharacterClass(
        "base64_entropy", string.ascii_letters + string.digits + "+/_-", 24, 4.1
    ),
)
# High-entropy false positives: UUIDs, runs made up entirely of words or paths of words, and alphanumeric strings
# containing a placeholder or an alphabet sequence.
PLACEHOLDER_PATTERN = "example|placeholder|changeme|redacted|x{6}|0123456789|abcdefghij"
ALLOWLIST_PATTERNS = (
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    r"\A(?:(?:(?:[A-Z]?[a-z]++)++|[A-Z]++)?+[0-9]*+(?:[/_+-]|$))++\z",
    rf"(?<!\p{{Alnum}})(?=\p{{Alnum}}*?(?i:{PLACEHOLDER_PATTERN}))\p{{Alnum}}++",
)
# Runs are scanned in overlapping blocks of this many windows to keep the scan state small.
WINDOWS_PER_BLOCK = 256


@dataclass(frozen=True)
class SecretScanner:
    """Finds the leftmost non-overlapping matches of each of the ``patterns``, as well as high-entropy substrings.

    Every run of a class's characters is a candidate, excluding the parts that match an ``allowed`` regex. Sliding
    windows that reach the class's Shannon entropy threshold are merged into spans. An entropy span is dropped if an
    earlier span covers it; pattern spans are always kept.

    Each text is scanned within its row, in linear time and without a shuffle, so duplicate rows and empty tables need
    no special handling. A null or empty text has no spans.
    """

    patterns: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed: Sequence[str] = ALLOWLIST_PATTERNS
    text: str = "text"

    def scan(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``secrets``: each span's ``kind``, ``start`` and exclusive ``end``, in zero-based code points.

        Spans are sorted by start, with ties in the order of the patterns and classes. Other columns are preserved.
        """
        return documents.withColumn("secrets", self.spans(col(self.text)))

    def redact(self, documents: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
        """Replace each group of adjacent or overlapping spans with ``placeholder``, leaving the rest unchanged."""
        text = col(self.text)

        def redact_spans(spans: Column) -> Column:
            return when(
                size(spans) > 0, array_join(_between(text, spans), placeholder)
            ).otherwise(text)

        return documents.withColumn(self.text, let(self.spans(text), redact_spans))

    def spans(self, text: Column) -> Column:
        """Return the column expression for the span array that ``scan`` adds."""
        text, kinds = coalesce(text, lit("")), [
            rule.kind for rule in (*self.patterns, *self.classes)
        ]
        span_arrays = [
            _find_pattern_spans(text, pattern, rank)
            for rank, pattern in enumerate(self.patterns)
        ]
        span_arrays += [
            self._random(text, char_class, rank)
            for rank, char_class in enumerate(self.classes, len(self.patterns))
        ]

        def drop_covered_spans(spans: Column) -> Column:
            def label_or_drop(span: Column, max_preceding_end: Column) -> Column:
                labelled = make_struct(
                    kind=lit(kinds)[span["rank"]], start=span["start"], end=span["end"]
                )
                return when(
                    (span["rank"] < len(self.patterns))
                    | (span["end"] > max_preceding_end),
                    labelled,
                )

            return array_compact(
                zip_with(spans, _max_preceding_end(spans), label_or_drop)
            )

        return let(sort_array(concat(*span_arrays)), drop_covered_spans)

    def _random(self, text: Column, char_class: CharacterClass, rank: int) -> Column:
        allowlist_regex = "|".join(f"(?:{regex})" for regex in self.allowed) or "(?!)"
        runs = _matches(
            text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
        )

        def extract_candidates(run: Column) -> Column:
            return _find_unmatched_segments(run["text"], allowlist_regex, run["start"])

        def scan_candidate(candidate: Column) -> Column:
            relative_spans = find_high_entropy_spans(candidate["text"], char_class)
            return transform(
                relative_spans,
                lambda span: _make_span(
                    candidate["start"] + span[0], rank, candidate["start"] + span[1]
                ),
            )

        return flatten(
            transform(flatten(transform(runs, extract_candidates)), scan_candidate)
        )


def find_high_entropy_spans(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the start and end of each group of adjacent or overlapping windows that reach the entropy threshold."""
    window_size = char_class.window
    stride = WINDOWS_PER_BLOCK
    blocks = regexp_extract_all(
        candidate,
        lit(f"(?=(.{{{window_size},{stride + window_size - 1}}})).{{1,{stride}}}"),
        1,
    )

    def merge_windows(ends: Column) -> Column:
        def is_boundary(end: Column, neighbour_index: Column) -> Column:
            return coalesce(
                F.abs(end - get(ends, neighbour_index)) > window_size, lit(True)
            )

        first_ends = F.filter(ends, lambda end, index: is_boundary(end, index - 1))
        last_ends = F.filter(ends, lambda end, index: is_boundary(end, index + 1))
        return zip_with(
            first_ends, last_ends, lambda first, last: array(first - window_size, last)
        )

    return let(
        flatten(
            transform(
                blocks,
                lambda block, index: _find_high_entropy_window_ends(
                    block, index * stride, char_class
                ),
            )
        ),
        merge_windows,
    )


def _find_high_entropy_window_ends(
    block: Column, offset: Column, char_class: CharacterClass
) -> Column:
    """Return the end positions of windows that reach the entropy threshold, for a block starting at ``offset``.

    A window of w characters with counts c has entropy log2(w) - sum(c log2 c) / w. Each step decrements one count and
    increments another, so only two terms of the sum change. The sum is stored as an integer scaled by 1e9 to avoid
    floating-point drift. The counts are copied on every step, so they are packed into a few 64-bit words.
    """
    window_size = char_class.window
    counter_bits = char_class.window.bit_length()
    terms = [
        round(1e9 * count * math.log2(max(count, 1)))
        for count in range(window_size + 1)
    ]
    term_deltas = lit([after - before for before, after in zip(terms, terms[1:])]).cast(
        "array<long>"
    )
    max_total = (
        round(1e9 * window_size * (math.log2(window_size) - char_class.bits))
        + window_size
    )
    counters_per_word = 63 // counter_bits
    zero = lit(0).cast("long")

    def locate_counter(symbol: Column) -> Column:
        return make_struct(
            word=(symbol / counters_per_word).cast("int"),
            shift=symbol % counters_per_word * counter_bits,
        )

    def scan_windows(counters: Column) -> Column:
        def advance_window(state: Column, step: Column) -> Column:
            counts = state["counts"]
            index = step["place"]
            incoming = step["enters"]
            outgoing = step["leaves"]

            def get_count(counter: Column) -> Column:
                return call_function(
                    "shiftright", counts[counter["word"]], counter["shift"]
                ).bitwiseAND((1 << counter_bits) - 1)

            def get_increment(counter: Column, word_index: Column) -> Column:
                return when(
                    counter["word"] == word_index,
                    call_function("shiftleft", zero + 1, counter["shift"]),
                ).otherwise(0)

            delta = term_deltas[get_count(incoming)] - when(
                index >= window_size, term_deltas[get_count(outgoing) - 1]
            ).otherwise(0)
            total = state["total"] + when(incoming.eqNullSafe(outgoing), 0).otherwise(
                delta
            )
            ends = when(
                (index + 1 >= window_size) & (total <= max_total),
                array_append(state["ends"], offset + index + 1),
            )
            updated_counts = transform(
                counts,
                lambda packed, word_index: packed
                - get_increment(outgoing, word_index)
                + get_increment(incoming, word_index),
            )
            return make_struct(
                counts=updated_counts, total=total, ends=ends.otherwise(state["ends"])
            )

        def make_step(incoming: Column, index: Column) -> Column:
            return make_struct(
                place=index, enters=incoming, leaves=get(counters, index - window_size)
            )

        zeros = array_repeat(
            zero, math.ceil(len(char_class.alphabet) / counters_per_word)
        )
        initial_state = make_struct(
            counts=zeros, total=zero, ends=array().cast("array<int>")
        )
        return aggregate(transform(counters, make_step), initial_state, advance_window)[
            "ends"
        ]

    symbols = transform(
        split(block, ""), lambda char: instr(lit(char_class.alphabet), char) - 1
    )
    return let(transform(symbols, locate_counter), scan_windows)


def _find_pattern_spans(text: Column, pattern: SecretPattern, rank: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            length(regexp_extract(match["text"], pattern.regex, pattern.group))
            >= pattern.min_length
        )

    matches = F.filter(_matches(text, pattern.regex), meets_min_length)
    return transform(
        matches,
        lambda match: _make_span(
            match["start"], rank, match["start"] + length(match["text"])
        ),
    )


def _matches(text: Column, regex: str) -> Column:
    """Return each match's ``text`` and ``start``, computed as the total length of the preceding matches and gaps."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(matches))
        ends = running(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return zip_with(
            matches,
            ends,
            lambda match, end: make_struct(text=match, start=end - length(match)),
        )

    extracted = regexp_extract_all(text, lit(regex), 0)
    return let(
        extracted,
        lambda matches: when(size(matches) > 0, add_offsets(matches)).otherwise(
            array()
        ),
    )


def _find_unmatched_segments(text: Column, regex: str, offset: Column) -> Column:
    """Return the ``text`` and ``start`` of each gap around the matches, for a text starting at ``offset``."""

    def add_offsets(gaps: Column) -> Column:
        starts = array_prepend(running(gaps["stride"]), 0)
        return zip_with(
            gaps,
            starts,
            lambda gap, start: make_struct(text=gap["text"], start=offset + start),
        )

    def add_stride(gap: Column, match: Column) -> Column:
        return make_struct(
            text=gap, stride=length(gap) + coalesce(length(match), lit(0))
        )

    gaps = zip_with(
        split(text, regex), regexp_extract_all(text, lit(regex), 0), add_stride
    )
    return F.filter(let(gaps, add_offsets), lambda gap: gap["text"] != "")


def _make_span(start: Column, rank: int, end: Column) -> Column:
    return make_struct(start=start, rank=rank, end=end)


def _max_preceding_end(spans: Column) -> Column:
    """For each span, return the maximum end offset of the preceding spans."""
    return F.slice(array_prepend(running(spans["end"], greatest), 0), 1, size(spans))


def _between(text: Column, spans: Column) -> Column:
    """Return the text segments outside the spans.

    Segments are read from a character array, because each substring call would rescan the text from the start.
    """
    gaps = zip_with(
        _max_preceding_end(spans), spans["start"], lambda start, end: array(start, end)
    )
    gaps = F.filter(gaps, lambda gap, index: (index == 0) | (gap[0] < gap[1]))
    gaps = array_append(gaps, array(array_max(spans["end"]), length(text)))

    def extract_segments(characters: Column) -> Column:
        def extract_segment(gap: Column) -> Column:
            return array_join(
                transform(positions(gap[0], gap[1]), lambda index: characters[index]),
                "",
            )

        return transform(gaps, extract_segment)

    return let(split(text, ""), extract_segments)
