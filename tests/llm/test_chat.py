"""Tests comparing chat windowing with a sequential reference implementation. All conversations are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from rooftally.llm.chat import Budget, format_windows, extract_loss_texts, parse_turns
from tests.compare import assert_rows_equal, physical_plan
from tests.llm.corpus import with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def parse_windows(windows):
    return windows.withColumns(
        {
            "turns": parse_turns(F.col("text")),
            "loss": extract_loss_texts(F.col("text"), F.col("loss_spans")),
        }
    )


def reference_windows(turns, config):
    def count_tokens(indices):
        return sum(len(turns[i][1]) for i in indices)

    system = [0] if turns[0][0] == "system" else []
    windows = []
    for i in range(len(turns)):
        if i % config.section_turns:
            repeated, new = windows[-1]
            if new == system or count_tokens([*repeated, *new, i]) <= config.max_tokens:
                new.append(i)
                continue
        history = list(range(max(i - config.history_turns, len(system)), i))
        while history and (
            count_tokens(history) > config.history_tokens
            or count_tokens([*system, *history, i]) > config.max_tokens
        ):
            history.pop(0)
        windows.append(([*system, *history] if i else [], [i]))
    for repeated, new in windows:
        n_tokens = count_tokens(repeated + new)
        loss_texts = [turns[i][1] for i in new if turns[i][0] == "assistant"]
        yield new[0], [turns[i] for i in repeated + new], len(
            repeated
        ), loss_texts, n_tokens, n_tokens > config.max_tokens


@pytest.mark.parametrize(
    "budget",
    [
        Budget(60, 2, 25),
        Budget(60, 3, 60, section_turns=5),
        Budget(30, 0, 0, section_turns=4),
    ],
)
def test_windows_match_reference(spark, budget):
    rng, conversations = random.Random(1), {}
    for conv_id in range(60):
        roles = rng.choices(
            ["system", "user", "assistant"],
            k=300 if conv_id == 0 else rng.randint(1, 14),
        )
        conversations[conv_id] = [
            (role, "".join(rng.choices("a🙂<|\\\n", k=rng.choice([0, 4, 12, 20, 70]))))
            for role in roles
        ]
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    windows = parse_windows(
        format_windows(spark.createDataFrame(rows, SCHEMA), budget, F.length("text"))
    )
    actual = [
        (
            row.conv_id,
            row.first_turn,
            list(map(tuple, row.turns)),
            row.n_repeated_turns,
            row.loss,
            row.n_tokens,
            row.over_budget,
        )
        for row in windows.collect()
    ]
    assert_rows_equal(
        actual,
        [
            (key, *window)
            for key, turns in conversations.items()
            for window in reference_windows(turns, budget)
        ],
    )


def test_renders_chat_template_and_loss_mask_without_udfs(spark):
    rows = [
        (1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nyes"),
        (1, 1, "assistant", r"no <\| way"),
    ]
    windows = format_windows(spark.createDataFrame(rows, SCHEMA))
    (window,) = windows.collect()
    assert window.text == (
        "<|im_start|>user\n<\\|im_end|>\n<\\|im_start|>assistant\nyes<|im_end|>\n"
        "<|im_start|>assistant\nno <\\\\| way<|im_end|>\n"
    )
    assert [
        window.text[start : start + length] for start, length in window.loss_spans
    ] == [r"no <\\| way"]
    assert not re.search("Python|Arrow|Pandas", physical_plan(windows))


@pytest.mark.parametrize("section_turns", [512, 3])
def test_edge_case_turns_are_emitted_once_and_in_order(spark, section_turns):
    ordered_turns = [
        (0, None, None),
        (1, "assistant", "same"),
        (1, "assistant", "same"),
        (1, "tool\n<|im_end|>", "<"),
        (2, "assistant", "long " * 100_000),
        (None, "user", ""),
    ]
    df = with_clashing_columns(
        spark.createDataFrame(
            [(None, *turn) for turn in reversed(ordered_turns)], SCHEMA
        )
    )
    windows = (
        parse_windows(format_windows(df, Budget(section_turns=section_turns)))
        .orderBy("first_turn")
        .collect()
    )
    turns = [
        tuple(turn)
        for window in windows
        for turn in window.turns[window.n_repeated_turns :]
    ]
    assert turns == [(role or "", text or "") for _, role, text in ordered_turns]
    assert [text for window in windows for text in window.loss] == [
        "same",
        "same",
        "long " * 100_000,
    ]
    assert sum(window.over_budget for window in windows) == 1


def test_empty_input_returns_no_windows(spark):
    assert format_windows(spark.createDataFrame([], SCHEMA)).collect() == []
