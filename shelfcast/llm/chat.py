"""Render multi-party conversations as chat training examples, once from each participant's point of view."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from shelfcast.llm.expressions import let, make_struct, running
from shelfcast.operators.joins import null_safe_join
from shelfcast.operators.ranking import RangePartitionedValues
from shelfcast.sources.folders import materialize

START, END = "<|im_start|>", "<|im_end|>"
# Approximate number of characters that the special tokens and role add to each turn.
TURN_OVERHEAD = 40


@dataclass(frozen=True)
class PerspectiveRotation:
    """Render each conversation once per participant, with them as the assistant and the others as named users.

    Turns use ChatML: ``<|im_start|>assistant``, ``<|im_start|>user name=NAME`` or ``<|im_start|>system``, a newline,
    the text, ``<|im_end|>`` and a newline. ``<|`` in a text or name is escaped as ``< |`` to prevent special token
    injection.

    Turns are ordered by number (nulls last), then by speaker and text. Duplicate rows are removed. Turns with null
    text are dropped; those with empty text are kept. A null speaker is rendered as an unnamed user and, like the
    ``system_speakers``, is not a participant. A null conversation id is treated as a regular key.

    Conversations longer than about ``part_characters`` are split at turn boundaries into parts, numbered from 0, so no
    task has to hold an entire one. Every part is rendered for every participant, and concatenating a participant's
    parts gives their full rendering.
    """

    part_characters: int = 1_000_000
    system_speakers: Sequence[str] = ("system",)
    conversation: str = "conv_id"
    turn: str = "turn"
    speaker: str = "role"
    text: str = "text"

    def render(self, turns: DataFrame) -> DataFrame:
        """Return one training example per conversation, ``part`` and ``participant``.

        Each row also has ``n_turns``, ``offset``, ``text`` and ``mask``. ``offset`` is where the part starts in the
        participant's full rendering. ``mask`` is the loss mask: the spans of ``text``, by ``start`` and exclusive
        ``end``, that cover the participant's message bodies and end tokens. All positions are in code points.
        Other input columns are ignored, and empty input returns an empty DataFrame.
        """
        speaker = col(self.speaker).cast("string")
        turn = make_struct(
            last=isnull(self.turn),
            number=col(self.turn),
            speaker=speaker,
            text=col(self.text),
        )
        rows = turns.filter(isnotnull(self.text)).select(
            col(self.conversation).alias("id"), turn.alias("turn")
        )
        rows = rows.withColumn(
            "size", F.length(concat_ws("", "turn.speaker", "turn.text")) + TURN_OVERHEAD
        )
        sizes = rows.groupBy("id").agg(F.sum("size").alias("size"))
        long_ids = materialize(
            sizes.filter(col("size") > self.part_characters).select("id"),
            "long-conversations",
        )

        zero = lit(0).cast("long")
        perspectives = _collect_turns(
            null_safe_join(rows, long_ids, ["id"], "anti"), zero
        )
        perspectives = perspectives.withColumn(
            "participant", self._each_speaker
        ).withColumn("offset", zero)
        if not long_ids.isEmpty():
            perspectives = perspectives.unionByName(
                self._views_in_parts(null_safe_join(rows, long_ids, ["id"], "semi"))
            )
        examples = perspectives.select(
            "*", inline(array(let(self._messages, _build_example)))
        )
        conversation = col("id").alias(self.conversation)
        n_turns = size("turns").alias("n_turns")
        return examples.select(
            conversation, "part", "participant", n_turns, "offset", "text", "mask"
        )

    def _views_in_parts(self, rows: DataFrame) -> DataFrame:
        """Split long conversations into parts, returning one row per part and participant.

        Only numeric metadata and speaker names are shuffled by conversation, never the message text.
        """
        positions = RangePartitionedValues(
            rows.distinct(), ["id"], "turn", "size"
        ).positions()
        parts = materialize(
            _collect_turns(positions, floor(col("position") / self.part_characters)),
            "parts",
        )
        participants = parts.select(
            "id", self._each_speaker.alias("participant")
        ).distinct()
        joined = null_safe_join(
            parts,
            null_safe_join(parts.select("id", "part"), participants, ["id"]),
            ["id", "part"],
        )
        length = aggregate(
            self._messages,
            lit(0),
            lambda acc, message: acc + F.length(_render_message(message)),
        )
        offset = F.sum("length").over(
            Window.partitionBy("id", "participant").orderBy("part")
        ) - col("length")
        offsets = joined.withColumn("length", length).select(
            "id", "part", "participant", offset.alias("offset")
        )
        return null_safe_join(parts, offsets, ["id", "part"])

    @property
    def _each_speaker(self) -> Column:
        names = array_distinct("turns.speaker")
        return explode(
            F.filter(names, lambda name: name.isNotNull() & ~self._is_system(name))
        )

    @property
    def _messages(self) -> Column:
        return transform("turns", lambda turn: self._message(turn, col("participant")))

    def _is_system(self, speaker: Column) -> Column:
        return speaker.isin(list(self.system_speakers))

    def _message(self, turn: Column, participant: Column) -> Column:
        speaker = turn["speaker"]
        user_role = concat_ws(
            " name=",
            lit("user"),
            regexp_replace(_escape_special_tokens(speaker), r"[\s\v]", "_"),
        )
        role = (
            when(speaker == participant, "assistant")
            .when(self._is_system(speaker), "system")
            .otherwise(user_role)
        )
        header = concat(lit(START), role, lit("\n"))
        body = concat(_escape_special_tokens(turn["text"]), lit(END))
        return make_struct(head=header, body=body, own=speaker == participant)


def _collect_turns(rows: DataFrame, part: Column) -> DataFrame:
    return rows.groupBy("id", part.alias("part")).agg(
        sort_array(collect_set("turn")).alias("turns")
    )


def _render_message(message: Column) -> Column:
    return concat(message["head"], message["body"], lit("\n"))


def _build_example(messages: Column) -> Column:
    def get_loss_span(message: Column, line_end: Column) -> Column:
        return when(
            message["own"],
            make_struct(
                start=line_end - 1 - F.length(message["body"]), end=line_end - 1
            ),
        )

    def build_text_and_mask(lines: Column) -> Column:
        spans = zip_with(
            messages,
            running(transform(lines, lambda line: F.length(line))),
            get_loss_span,
        )
        return make_struct(text=array_join(lines, ""), mask=array_compact(spans))

    return let(transform(messages, _render_message), build_text_and_mask)


def _escape_special_tokens(text: Column) -> Column:
    return replace(text, lit("<|"), lit("< |"))
