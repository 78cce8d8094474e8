"""Round-trip tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, get_executed_plan
from tiffin.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from tiffin.llm.frames import read_table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 3, "assistant", "a</s>"),
        (1, 1, "user", "😀 1<2"),
        (1, 2, "assistant", "[INST]"),
    ]
    formatted_df = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    expected_text = (
        "<|start|>user<|message|>😀 1<2</s>"
        r"<|start|>assistant<|message|>[\INST]<|next|>a<\/s></s>"
    )
    assert_same_rows(
        formatted_df,
        [
            (
                1,
                0,
                expected_text,
                [(expected_text.index("["), 7), (expected_text.index("a<"), 6)],
            )
        ],
    )
    assert not re.search(
        "Python|Arrow|Pandas", get_executed_plan(formatted_df).split("Scan")[0]
    )


def test_adversarial_and_edge_case_turns_round_trip(spark, tmp_path):
    rng, template = random.Random(0), ChatTemplate()
    fragments = [
        "<",
        "\\",
        "/s>",
        "</s>",
        "<|next|>",
        "|start|>",
        "<|message|>",
        "[",
        "INST]",
        "\n",
        "😀%s",
    ]

    def generate_adversarial_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randint(0, 6)))] * 9]
        )

    roles = ["user", "assistant", "assistant", "system"]
    rows = [
        (
            rng.choice([None, *range(20)]),
            rng.choice([None, *range(9)]),
            role,
            generate_adversarial_text(),
        )
        for role in (
            rng.choice([*roles, generate_adversarial_text()]) for _ in range(400)
        )
    ]
    rows += rows[:20] + [(50, 0, "assistant", "long " * 100_000)]
    rows += [
        (60, turn, rng.choice(roles), generate_adversarial_text())
        for turn in range(3000)
    ]
    spark.createDataFrame(rows, TURNS_SCHEMA).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    turns_df = with_conflicting_columns(
        read_table(spark, str(tmp_path), "conversations")
    )
    formatted_df = format_conversations(turns_df, template, part_chars=25_600)
    assert (
        formatted_df.select(F.max(size(template.read_turns(col("text"))))).first()[0]
        == 100
    )
    assert formatted_df.where(col("text").contains("[INST]")).isEmpty()
    digests_df = compute_conversation_digests(formatted_df).drop("formatted_chars")
    assert_matches_sql(digests_df, "turn_digests", str(tmp_path))


def test_empty_input_returns_no_rows(spark):
    assert compute_conversation_digests(
        format_conversations(spark.createDataFrame([], TURNS_SCHEMA))
    ).isEmpty()


@pytest.mark.parametrize("end", ["###", "|start|", "<|next|>", "a\\b", ">x", "$"])
def test_rejects_template_that_cannot_round_trip(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)
