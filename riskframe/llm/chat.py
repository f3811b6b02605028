"""Format conversations for training using only Spark SQL expressions.

A chat template defines the turn delimiters, the roles included in the loss, and a finite-state machine of allowed role
transitions. The state is the previous turn's role, so each turn can be validated against its predecessor and
conversations of any length can be processed in parallel chunks.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    lag,
    length,
    lit,
    max_by,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

CONV_ID_COL = "conv_id"
START_STATE = "<start>"
TURNS_PER_CHUNK = 1024
_LAST_CHUNK_ID = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening``, role, ``separator``, text, ``closing`` and ``between``.

    ``transitions`` lists the roles that may follow each state, and a complete conversation ends in one of the
    ``final_states``. The loss mask covers the text of ``learned_roles``, plus their closing marker if ``learn_closing``
    is set. Markers and the escape character inside text are encoded as ``escape`` plus a digit to prevent turn
    injection.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    between: str = "\n"
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    transitions: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            START_STATE: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    final_states: Sequence[str] = ("assistant",)
    learned_roles: Sequence[str] = ("assistant",)
    learn_closing: bool = False

    def __post_init__(self):
        markers = (self.opening, self.closing, self.separator)
        if len(self.escape) != 1 or any(
            not marker or marker[0].isdigit() or self.escape in marker
            for marker in markers
        ):
            raise ValueError(
                "no marker may be empty, start with a digit or hold the escape, which is one character"
            )

    def segments(
        self, turns: DataFrame, turns_per_chunk: int = TURNS_PER_CHUNK
    ) -> DataFrame:
        """Return the ``position`` and ``segments`` for each row of ``conv_id``, ``turn``, ``role`` and ``text``.

        Each segment has a ``text`` and a ``loss`` flag. ``allowed`` indicates whether the role transition is valid.
        Null roles and texts become empty strings, null turns sort last, and ties are broken by role and text. Duplicate
        rows count as separate turns, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
        """
        validated_df = self._walk(
            _assign_turn_chunks(turns, turns_per_chunk).withColumn("rows", lit(1)),
            "text",
        )
        segments = self._segments(col("role"), col("text")).alias("segments")
        return validated_df.select(
            f"key.{CONV_ID_COL}", "position", "role", "allowed", segments
        )

    def validate(
        self, turns: DataFrame, turns_per_chunk: int = TURNS_PER_CHUNK
    ) -> DataFrame:
        """Validate role order per ``conv_id``, reporting the first invalid turn's position as ``first_violation``.

        ``valid`` means there is no violation, and ``complete`` that the conversation also ends in a final state. The
        text column is never read, and rows with the same turn and role are pre-aggregated before the shuffle.
        """
        runs = (
            _assign_turn_chunks(turns, turns_per_chunk)
            .groupBy("key", "stretch", "turn", "role")
            .count()
        )
        repeats_valid = (col("rows") == 1) | self._allows(col("role"), col("role"))
        violation = when(~col("allowed"), col("position")).when(
            ~repeats_valid, col("position") + 1
        )
        is_valid = count(violation) == 0
        in_final_state = max_by("role", "position").isin(list(self.final_states))
        conversations = self._walk(runs.withColumnRenamed("count", "rows")).groupBy(
            f"key.{CONV_ID_COL}"
        )
        return conversations.agg(
            F.min(violation).alias("first_violation"),
            is_valid.alias("valid"),
            (is_valid & in_final_state).alias("complete"),
        )

    def format(self, turns: DataFrame) -> DataFrame:
        """Build one training example per conversation: ordered ``segments``, full ``text`` and validation results.

        Conversations are formatted even if their role order is invalid. The text is shuffled once. Each example is a
        single row, so use ``segments`` for conversations too large to fit in one.
        """
        sorted_turns = sort_array(
            collect_list(struct("stretch", "turn", "role", "text"))
        )
        segments = flatten(
            transform(sorted_turns, lambda turn: self._segments(turn.role, turn.text))
        )
        examples_df = (
            _assign_turn_chunks(turns, TURNS_PER_CHUNK)
            .groupBy("key")
            .agg(segments.alias("segments"))
        )
        validation_df = (
            self.validate(turns)
            .withColumn("key", struct(CONV_ID_COL))
            .hint("shuffle_hash")
        )
        return (
            validation_df.join(examples_df, "key")
            .drop("key")
            .withColumn("text", array_join("segments.text", ""))
        )

    def read_turns(self, text: Column | str) -> Column:
        """Parse formatted text back into an array of ``role`` and ``text`` structs."""

        def parse_turn(formatted_turn: Column) -> Column:
            body = substring_index(formatted_turn, self.closing, 1)
            role = substring_index(body, self.separator, 1)
            content = substr(body, length(role) + len(self.separator) + 1)
            return struct(
                self.unescaped(role).alias("role"),
                self.unescaped(content).alias("text"),
            )

        parts = split(text, re.escape(self.opening))
        return transform(F.filter(parts, lambda _, index: index > 0), parse_turn)

    def unescaped(self, text: Column) -> Column:
        return _apply_replacements(
            text,
            [(escaped, raw) for raw, escaped in reversed(self._codes(self.separator))],
        )

    def _codes(self, *extra_markers: str) -> list[tuple[str, str]]:
        markers = (self.escape, self.opening, self.closing, *extra_markers)
        return [
            (marker, f"{self.escape}{digit}") for digit, marker in enumerate(markers)
        ]

    def _walk(self, runs: DataFrame, *tiebreak_cols: str) -> DataFrame:
        """Apply the state machine to runs of length ``rows``, adding each first turn's ``position`` and ``allowed``."""
        last_role = F.max(struct("turn", "role"))["role"].alias("last_role")
        chunk_stats = runs.groupBy("key", "stretch").agg(
            F.sum("rows").alias("turns"), last_role
        )
        conv_window = Window.partitionBy("key").orderBy("stretch")
        turns_before = (F.sum("turns").over(conv_window) - col("turns")).alias(
            "turns_before"
        )
        chunk_states = chunk_stats.select(
            "*",
            turns_before,
            lag("last_role", 1, START_STATE).over(conv_window).alias("entry_state"),
        )

        chunk_window = Window.partitionBy("key", "stretch").orderBy(
            "turn", "role", *tiebreak_cols
        )
        rows_before = F.sum("rows").over(
            chunk_window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("rows")
        state = coalesce(lag("role").over(chunk_window), "entry_state")
        new_columns = {
            "position": col("turns_before") + rows_before,
            "allowed": self._allows(state, col("role")),
        }
        return runs.join(chunk_states, ["key", "stretch"]).withColumns(new_columns)

    def _allows(self, state: Column, role: Column) -> Column:
        conditions = [
            (state == source) & role.isin(*roles)
            for source, roles in self.transitions.items()
        ]
        return array_contains(array(*conditions), True)

    def _segments(self, role: Column, content: Column) -> Column:
        include_in_loss = role.isin(list(self.learned_roles))
        escaped_role = _apply_replacements(role, self._codes(self.separator))
        parts = (
            (concat(lit(self.opening), escaped_role, lit(self.separator)), lit(False)),
            (_apply_replacements(content, self._codes()), include_in_loss),
            (lit(self.closing), include_in_loss & lit(self.learn_closing)),
            (lit(self.between), lit(False)),
        )
        return array(
            *(struct(text.alias("text"), loss.alias("loss")) for text, loss in parts)
        )


def _assign_turn_chunks(turns: DataFrame, turns_per_chunk: int) -> DataFrame:
    """Assign each turn a chunk id (``stretch``) and a null-safe join key (``key``) wrapping ``conv_id``."""
    message_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    chunk_id = expr(f"coalesce(turn DIV {turns_per_chunk}, {_LAST_CHUNK_ID})").alias(
        "stretch"
    )
    return turns.select(
        struct(CONV_ID_COL).alias("key"), chunk_id, "turn", *message_cols
    )


def _apply_replacements(
    text: Column, replacements: Sequence[tuple[str, str]]
) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text)
