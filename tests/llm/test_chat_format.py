"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from curbline.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    round_trip_digests,
)
from curbline.llm.tables import SCHEMAS
from tests.comparing import assert_same_rows, to_dicts
from tests.llm.samples import EDGE_CASE_TEXTS, make_df


def make_turns(spark, rows):
    turns = make_df(spark, rows, SCHEMAS["conversations"])
    return turns.withColumns(
        {name: F.lit("mine") for name in ("part", "piece", "formatted")}
    )


def expected_digests(rows: list[tuple]) -> list[tuple]:
    """Return the expected round-trip digests, excluding the formatted length."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_hash, loss_hash = (
            sha256(value.encode()).hexdigest() for value in (full_text, loss_text)
        )
        digests.append((conv_id, len(turns), full_hash, len(loss_text), loss_hash))
    return digests


def test_formats_conversation_with_escaping_and_loss_spans(spark):
    rows = [(1, 1, "assistant", "é</s>"), (1, 0, "user", "a\\b")]
    (row,) = to_dicts(format_conversations(make_turns(spark, rows)))
    assert row["formatted"] == (
        "<|im_start|>user<|im_sep|>a\\\\b<|im_end|><|im_start|>assistant<|im_sep|>é<\\/s><|im_end|>"
    )
    assert row["loss_spans"] == [{"start": 71, "end": 77}]


@pytest.mark.parametrize("limits", [{}, {"part_turns": 3, "piece_bytes": 100}])
def test_round_trips_adversarial_edge_case_and_tied_turns(spark, limits):
    rng, template = random.Random(5), ChatTemplate()
    fragments = [
        *template.controls,
        "\\",
        "<",
        "<\\/s>",
        "|im_end|>",
        "\n",
        "é",
        "\U0001f600",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    roles = ["user", "assistant", "assistant", None, "<|im_sep|>assistant"]
    rows = [
        (
            rng.choice([None, *range(20)]),
            rng.choice([None, *range(-4, 9)]),
            rng.choice(roles),
            text,
        )
        for text in [*texts, "long " * 500_000]
    ]
    rows += rows[:20]
    pieces = format_conversations(make_turns(spark, rows), **limits)
    assert_same_rows(
        round_trip_digests(pieces).drop("formatted_chars"), expected_digests(rows)
    )
    for piece in to_dicts(pieces):
        counts = [piece["formatted"].count(control) for control in template.controls]
        assert counts == [piece["n_turns"]] * 3 + [0] * len(template.reserved)
        assert not limits or piece["n_turns"] <= 4


def test_empty_table(spark):
    assert round_trip_digests(format_conversations(make_turns(spark, []))).isEmpty()


@pytest.mark.parametrize("control", ["x", "a\\b", "<<SYS>>", "<|im"])
def test_rejects_unescapable_control_strings(control):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(control,))
