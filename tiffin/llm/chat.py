"""Format conversations as training text with a loss mask, using only native Spark expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    format_string,
    greatest,
    lit,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from tiffin.functions.binding import bind_once
from tiffin.operators.ordered import with_preceding_aggregate

# Each turn counts as at least this many characters, which also bounds the turns per part.
_MIN_TURN_CHARS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start``, role, ``body``, turns joined by ``next_turn``, then ``end``.

    These four delimiters and the tokenizer's ``reserved`` strings are control tokens. Any that
    appear in a text or role are escaped with a backslash after their first character. If there are
    already backslashes there, one more is added, so escaping is reversible. Other text is unchanged.
    """

    start: str = "<|start|>"
    body: str = "<|message|>"
    next_turn: str = "<|next|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<unk>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        tokens = self._controls
        if len(set(tokens)) < len(tokens) or any(
            len(t) < 2 or "\\" in t for t in tokens
        ):
            raise ValueError(
                "Control strings differ, and have two characters and no backslash"
            )
        for token, other in product(tokens, tokens):
            suffixes = (token[i:] for i in range(1, len(token)))
            if (token != other and token in other) or any(
                map(other.startswith, suffixes)
            ):
                raise ValueError(
                    f"The control strings {token} and {other} can run into each other"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.body, self.next_turn, self.end, *self.reserved)

    def _pattern(self, escape: str) -> str:
        """Build a regex matching a control token's first character (group 1), then ``escape``."""
        alternatives = (
            rf"{re.escape(t[0])}(?=\\*+{re.escape(t[1:])})" for t in self._controls
        )
        return f"({'|'.join(alternatives)}){escape}"

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in ``text``."""
        return regexp_replace(text, self._pattern(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return regexp_replace(text, self._pattern(r"\\"), "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into its original ``(role, text)`` turns."""

        def parse_message(header_and_body: Column) -> Column:
            role = self.unescape(replace(header_and_body[0], lit(self.start)))
            return transform(
                _split(header_and_body[1], self.next_turn),
                lambda text: struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        messages = array_remove(_split(formatted, self.end), "")
        return flatten(
            transform(
                messages,
                lambda message: bind_once(_split(message, self.body), parse_message),
            )
        )

    def read_masked(self, formatted: Column, loss_mask: Column) -> Column:
        """Extract, unescape and concatenate the text spans covered by ``loss_mask``."""
        texts = transform(
            loss_mask,
            lambda span: self.unescape(substr(formatted, span.start + 1, span.length)),
        )
        return array_join(texts, "")


def _split(text: Column, separator: str) -> Column:
    return split(text, re.escape(separator))


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into ``(role, texts)`` messages."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        merged = last.withField("texts", array_append(last.texts, turn.text))
        new_message = struct(turn.role.alias("role"), array(turn.text).alias("texts"))
        preceding = F.slice(messages, 1, size(messages) - 1)
        return when(last.role == turn.role, array_append(preceding, merged)).otherwise(
            array_append(messages, new_message)
        )

    initial = array().cast("array<struct<role string, texts array<string>>>")
    return aggregate(turns, initial, append_turn)


def _build_segments(messages: Column, template: ChatTemplate) -> Column:
    """Build a segment per turn: its text, ``before`` and ``after`` markup, and ``trained`` flag."""

    def build_message_segments(message: Column) -> Column:
        role = template.escape(message.role)
        header = concat(lit(template.start), role, lit(template.body))
        last_index = size(message.texts) - 1
        return transform(
            message.texts,
            lambda text, index: struct(
                when(index == 0, header).otherwise(template.next_turn).alias("before"),
                template.escape(text).alias("text"),
                when(index == last_index, template.end).otherwise("").alias("after"),
                message.role.isin(*template.trained_roles).alias("trained"),
            ),
        )

    return flatten(transform(messages, build_message_segments))


def _loss_mask(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc.written + F.length(segment.before)
        length = F.length(segment.text)
        updated_spans = array_append(
            acc.spans, struct(start.alias("start"), length.alias("length"))
        )
        return struct(
            (start + length + F.length(segment.after)).alias("written"),
            when(segment.trained, updated_spans).otherwise(acc.spans).alias("spans"),
        )

    empty_spans = array().cast("array<struct<start int, length int>>")
    initial = struct(lit(0).alias("written"), empty_spans.alias("spans"))
    return aggregate(segments, initial, accumulate_spans, lambda acc: acc.spans)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 1 << 18,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as training text.

    Returns ``conv_id``, ``part``, the formatted ``text`` and its ``loss_mask``: the spans of the
    trained roles' texts, as zero-based code point offsets. Conversations are split into parts with
    increasing numbers at the first turn boundary after every ``part_chars`` characters, so no task
    holds much more than that of any conversation. A turn is never split, regardless of length.

    Null texts and roles become empty strings. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are kept as separate turns. A null id is treated like any
    other id. Other columns are ignored, and empty input produces empty output.
    """
    order_cols = ["is_unnumbered", "turn", "role", "text"]
    normalized_df = turns_df.selectExpr(
        "conv_id",
        "turn IS NULL AS is_unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    turn_chars = greatest(F.length("role") + F.length("text"), lit(_MIN_TURN_CHARS))
    offsets_df = with_preceding_aggregate(
        normalized_df, ["conv_id"], order_cols, "sum", turn_chars, "earlier"
    )
    part = expr(f"coalesce(earlier, 0) DIV {part_chars}").alias("part")
    parts_df = offsets_df.groupBy("conv_id", part).agg(
        sort_array(collect_list(struct(*order_cols))).alias("turns")
    )
    segments = _build_segments(_merge_turns(col("turns")), template)
    rendered = transform(
        "pieces", lambda segment: concat(segment.before, segment.text, segment.after)
    )
    return parts_df.withColumn("pieces", segments).select(
        "conv_id",
        "part",
        array_join(rendered, "").alias("text"),
        _loss_mask(col("pieces")).alias("loss_mask"),
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted parts and compute counts and checksums for validating each conversation.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline, and
    ``loss_sha256`` hashes the unescaped text covered by the loss mask. Per-part SHA-256 digests
    cannot be combined, so unlike formatting, this requires each conversation to fit in one task.
    """
    turns = template.read_turns(col("text"))
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    parsed_df = formatted_df.withColumn("turns", turns).select(
        "conv_id",
        size("turns").alias("n_turns"),
        F.length("text").alias("chars"),
        struct(
            "part",
            array_join(lines, "").alias("transcript"),
            template.read_masked(col("text"), col("loss_mask")).alias("masked"),
        ).alias("content"),
    )
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum("chars").alias("formatted_chars"),
        sort_array(collect_list("content")).alias("parts"),
    )
    loss_text = array_join("parts.masked", "")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.transcript", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
