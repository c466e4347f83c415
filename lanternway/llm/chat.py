"""Rebuild conversations from their event logs and format them for training.

A log has the columns `conv_id`, `turn` (the message's position in the conversation), `seq` (the
event's position in the log), `kind`, `role` and `text`. The event kinds are:

    message      starts a message, with its role and any initial text
    delta        appends streamed text
    edit         replaces the text
    regenerate   discards the current attempt and starts another with any initial text
    delete       removes the message, unless a later event restarts it

Every kind except `delta` is a reset event. This module uses only DataFrame and SQL expressions, so
no Python runs on the executors.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    col,
    concat,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
)

from lanternway.functions.sql import with_sql_columns, to_named_columns, is_in
from lanternway.operators.joins import SkewSafeLookup, adaptive_skew_join
from lanternway.operators.ranking import with_row_number

RESET_EVENT_KINDS = ("message", "edit", "regenerate", "delete")
TURNS_PER_PART = 256
# Conversations with more events than this have superseded events dropped before aggregation.
LONG_HISTORY = 4_096
# Their deltas are also concatenated up front, in batches of this size.
DELTAS_PER_RUN = 4_096

_LAST_ROLE_SQL = "max(IF(role IS NULL, NULL, struct(seq, role))).role"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `start`, the role, `separator`, the text and `end`.

    Inside a role or text, these three markers and the `reserved` strings get `escape` inserted after
    their first character, and `escape` itself is doubled. This prevents text from injecting a turn
    and keeps the formatting reversible.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "<unk>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
    )
    escape: str = "␛"

    def __post_init__(self):
        control_tokens = self._controls()
        if len(self.escape) != 1 or any(
            len(token) < 2 or self.escape in token for token in control_tokens
        ):
            raise ValueError(
                "the escape is one character; control strings have two or more others"
            )
        markers = control_tokens[:3]
        suffixes = tuple(
            marker[i:] for marker in markers for i in range(1, len(marker))
        )
        if any(a.startswith(suffixes) or a in b for a, b in permutations(markers, 2)):
            raise ValueError("turn markers must not overlap or contain one another")

    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def escaped(self, text: Column) -> Column:
        first_char_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self._controls()
        )
        escape_pattern = "|".join([re.escape(self.escape), *first_char_patterns])
        return regexp_replace(text, escape_pattern, "$0\\" + self.escape)

    def unescaped(self, text: Column) -> Column:
        return regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into its original `(role, text)` turns."""

        def parse_turn(turn: Column) -> Column:
            body = substring_index(turn, self.end, 1)
            role, text = (
                substring_index(body, self.separator, side) for side in (1, -1)
            )
            return struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.start)), ""), parse_turn
        )

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract the original text of each `(start, end)` span from formatted text."""

        def extract_span(span: Column) -> Column:
            return self.unescaped(
                formatted.substr(span["start"] + 1, span["end"] - span["start"])
            )

        return transform(spans, extract_span)


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Resolve an event log into final messages and render them with `template`.

    Returns `conv_id`, `part`, `n_turns`, `formatted` and `loss_spans`: the offsets in `formatted`
    of the texts from `loss_roles`, in code points with an exclusive end. Each part covers
    `turns_per_part` turn numbers, so a very long conversation is split across rows and tasks;
    concatenating its parts in order gives the full conversation. Edge cases are handled as in
    `resolve_final_messages`, and texts are never truncated. Aggregation and rendering share a
    single shuffle of the texts.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    compacted_df = with_sql_columns(
        _compact_events(events), part=f"floor(turn / {turns_per_part})"
    )
    messages = _fold_message_events(
        compacted_df.repartition("conv_id", "part"), ["conv_id", "part", "turn"]
    )

    header_parts = (
        lit(template.start),
        template.escaped(col("role")),
        lit(template.separator),
    )
    body = template.escaped(col("text"))
    turns = messages.withColumns({"head": concat(*header_parts), "text": body})
    turn_length = length("head") + length("text") + len(template.end)
    cumulative_length = F.sum(turn_length).over(
        Window.partitionBy("conv_id", "part").orderBy("turn")
    )
    turns = turns.withColumns(
        {
            "end": (cumulative_length - len(template.end)).cast("int"),
            "rendered": concat("head", "text", lit(template.end)),
            "learned": col("role").isin(list(loss_roles)),
        }
    )
    span_sql = "struct(end - length(text) AS start, end)"
    return turns.groupBy("conv_id", "part").agg(
        *to_named_columns(
            n_turns="count(*)",
            formatted="array_join(sort_array(collect_list(struct(turn, rendered))).rendered, '')",
            loss_spans=f"sort_array(collect_list(IF(learned, {span_sql}, NULL)))",
        )
    )


def resolve_final_messages(events: DataFrame) -> DataFrame:
    """Return each message's `(conv_id, turn, role, text)` after applying events in `seq` order.

    Duplicate events count once. For events with the same `seq`, resets precede deltas, and
    remaining ties are broken by kind and text; a null `seq` sorts first. Events with a null or
    unknown kind are ignored. Null text is treated as empty. A message takes the last non-null role
    of its events, or an empty string. A null `conv_id` counts as one conversation, and a null
    `turn` as one message that sorts first. An empty log returns no rows. Other columns are ignored.
    """
    return _fold_message_events(_compact_events(events), ["conv_id", "turn"])


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed `(conv_id, turn, role, text)` rows to a log with one event per row.

    Every row becomes its own message, including duplicates. Turns are renumbered from 0, ordered by
    turn, role and text with nulls last. Conversations already numbered that way aren't shuffled.
    """

    def to_events(rows: DataFrame, turn_sql: str = "turn") -> DataFrame:
        order_columns = to_named_columns(
            turn=f"bigint({turn_sql})", seq=f"bigint({turn_sql})"
        )
        return rows.select(
            "conv_id", *order_columns, lit("message").alias("kind"), "role", "text"
        )

    def to_renumbered_events(rows: DataFrame) -> DataFrame:
        order = [asc_nulls_last(name) for name in ("turn", "role", "text")]
        return to_events(
            with_row_number(rows, ["conv_id"], order, "place"), "place - 1"
        )

    rows = turns.select("conv_id", "turn", "role", "text")
    is_sequential_sql = (
        "count(DISTINCT turn) = count(*) AND min(turn) = 0 AND max(turn) = count(*) - 1"
    )
    misnumbered_df = (
        rows.groupBy("conv_id")
        .agg(*to_named_columns(in_order=is_sequential_sql))
        .filter("NOT in_order")
    )
    return split_apply_by_key(
        rows, misnumbered_df, ["conv_id"], to_renumbered_events, to_events
    )


def split_apply_by_key(
    rows: DataFrame,
    selected_keys: DataFrame,
    key: list[str],
    slow_path: Callable[[DataFrame], DataFrame],
    fast_path: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `slow_path` to the rows whose key is in `selected_keys`, and `fast_path` to the rest.

    `selected_keys` must be unique by key, and its other columns are passed to `slow_path`. Key
    matching is null-safe.
    """
    key_struct = struct(*key)
    lookup_df = selected_keys.withColumns(
        {"_key": key_struct, "_chosen": lit(True)}
    ).drop(*key)
    lookup = SkewSafeLookup(lookup_df, "count(*)")
    if lookup.summary == [0]:
        return fast_path(rows)
    flagged_df = lookup.join(rows.withColumn("_key", key_struct), ["_key"], "left")
    unmatched_df = flagged_df.filter("_chosen IS NULL").select(*rows.columns)
    return fast_path(unmatched_df).unionByName(
        slow_path(flagged_df.filter("_chosen").drop("_key", "_chosen"))
    )


def _compact_events(events: DataFrame) -> DataFrame:
    """Keep events of known kinds, and compact long conversations from each message's last reset.

    Their deltas are concatenated in numbered batches (`run`), each replacing the events it covers.
    This avoids sending all events of a heavily edited, redelivered or streamed message to one task,
    while ordinary conversations only incur a count.
    """
    known_events = events.filter(
        is_in("kind", [*RESET_EVENT_KINDS, "delta"])
    ).selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "seq",
        "kind",
        "role",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )

    def compact_history(df: DataFrame) -> DataFrame:
        keyed_df = with_sql_columns(df, message="struct(conv_id, turn)")
        last_resets = keyed_df.groupBy("message").agg(
            *to_named_columns(
                since="max(IF(kind = 'delta', NULL, seq))", last_role=_LAST_ROLE_SQL
            )
        )
        active_events = adaptive_skew_join(keyed_df, last_resets, ["message"]).filter(
            "since IS NULL OR seq >= since"
        )
        return _batch_deltas(
            with_sql_columns(active_events, role="last_role")
            .select(*known_events.columns)
            .distinct()
        )

    long_conversations = (
        known_events.groupBy("conv_id").count().filter(f"count > {LONG_HISTORY}")
    )
    return split_apply_by_key(
        known_events,
        long_conversations,
        ["conv_id"],
        compact_history,
        lambda df: with_sql_columns(df, run="0L"),
    )


def _batch_deltas(active_events: DataFrame) -> DataFrame:
    """Concatenate deltas in batches by row count, so gaps or ties in `seq` don't cause skew."""
    numbered_df = with_row_number(
        active_events, ["conv_id", "turn"], ["seq", "text", "kind"], "place", "BIGINT"
    )
    events = with_sql_columns(numbered_df, run=f"place DIV {DELTAS_PER_RUN}")
    grouped_deltas = events.filter("kind = 'delta'").groupBy(
        "conv_id", "turn", "kind", "role", "run"
    )
    concat_sql = "array_join(sort_array(collect_list(struct(place, text))).text, '')"
    batched_deltas = grouped_deltas.agg(
        *to_named_columns(seq="min(seq)", text=concat_sql)
    )
    return batched_deltas.unionByName(events.filter("kind <> 'delta'").drop("place"))


def _fold_message_events(events: DataFrame, message: list[str]) -> DataFrame:
    """Build each message from its last reset event and the subsequent deltas in `seq` order."""
    states = events.groupBy(*message).agg(
        *to_named_columns(
            role=f"coalesce({_LAST_ROLE_SQL}, '')",
            restart="max(IF(kind = 'delta', NULL, struct(seq, kind, text)))",
            deltas="sort_array(collect_set(IF(kind = 'delta', struct(seq, run, text), NULL)))",
        )
    )
    active_deltas_sql = (
        "filter(deltas, each -> restart.seq IS NULL OR each.seq >= restart.seq)"
    )
    text_sql = f"concat_ws('', restart.text, {active_deltas_sql}.text) AS text"
    return states.filter("NOT restart.kind <=> 'delete'").selectExpr(
        *message, "role", text_sql
    )
