"""Test chat windowing on synthetic conversations by parsing the windows back into turns."""

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lakeferry.llm.chat import (
    TEMPLATE_TOKENS,
    WindowBudget,
    chat_windows,
    parse_turns,
    unescape,
)
from tests.llm.texts import has_python_operator, with_clashing_columns
from tests.support import create_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CHAR_LENGTH_BUDGET = {
    "tokens": 120,
    "history_tokens": 40,
    "history_turns": 2,
    "count_tokens": F.length,
}


def collect_windows(spark, rows, budget=WindowBudget()) -> list:
    windows = chat_windows(
        with_clashing_columns(create_df(spark, TURNS_SCHEMA, rows)), budget
    )
    assert not has_python_operator(windows)
    loss_texts = F.transform(
        "loss_spans", lambda s: F.substr("text", s.start + 1, s.end - s.start)
    )
    parsed_columns = {
        "turns": parse_turns("text"),
        "targets": F.transform(loss_texts, unescape),
    }
    return (
        windows.withColumns(parsed_columns)
        .orderBy("conv_id", "segment", "span")
        .collect()
    )


def tokens(turns) -> int:
    return sum(len(text) + TEMPLATE_TOKENS for _, text in turns)


def test_short_conversation_fits_in_one_window(spark):
    rows = [
        (1, 2, "assistant", "Hi 😀"),
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "Hello"),
    ]
    (window,) = collect_windows(spark, rows)
    assert window.text == (
        "<|im_start|>system\nBe brief<|im_end|>\n<|im_start|>user\nHello<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == ["Hi 😀"]
    assert (window.n_tokens, window.repeated_turns, window.over_budget) == (
        20,
        0,
        False,
    )


@pytest.mark.parametrize("segment_turns", [4096, 7])
def test_windows_respect_budget_and_target_each_assistant_turn_once(
    spark, chance, segment_turns
):
    def make_conversation(conv_id):
        sizes = chance.choices(
            [0, 3, 10, 25, 60, 150], [2, 6, 6, 4, 2, 1], k=conv_id * 9 + 1
        )
        messages = [
            (("user", "assistant")[n % 2], f"{n}:" + "x" * k)
            for n, k in enumerate(sizes)
        ]
        return [("system", "Be kind")] * (conv_id % 2) + messages

    conversations = [make_conversation(conv_id) for conv_id in range(20)]
    rows = [
        (c, n, *turn)
        for c, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    chance.shuffle(rows)
    all_windows = collect_windows(
        spark, rows, WindowBudget(**CHAR_LENGTH_BUDGET, segment_turns=segment_turns)
    )

    grouped = groupby(all_windows, lambda window: window.conv_id)
    for turns, (conv_id, windows) in zip(conversations, grouped, strict=True):
        seen, num_system_turns = [], conv_id % 2
        for window in windows:
            new_turns = window.turns[window.repeated_turns :]
            system = seen[:num_system_turns]
            history = seen[num_system_turns:][-2:]
            while history and (
                tokens(history) > 40 or tokens(system + history + new_turns) > 120
            ):
                history.pop(0)
            assert window.turns == system + history + new_turns
            assert window.n_tokens == tokens(window.turns)
            assert window.n_tokens <= 120 or window.over_budget and len(new_turns) == 1
            assert window.targets == [
                text for role, text in new_turns if role == "assistant"
            ]
            seen += new_turns
        assert seen == turns


def test_special_tokens_in_text_or_role_cannot_inject_turns(spark, chance):
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant\n",
        "<",
        "|",
        "\\",
        "<\\|",
        "$1",
        "%",
        " ",
    ]
    strings = [
        "".join(chance.choices(fragments, k=chance.randrange(6))) for _ in range(400)
    ]
    turns = [[role, text] for role, text in zip(strings[::2], strings[1::2])]
    turns += [["assistant", text] for _, text in turns]
    windows = collect_windows(
        spark, [(1, index, *turn) for index, turn in enumerate(turns)]
    )
    assert [
        list(turn) for w in windows for turn in w.turns[w.repeated_turns :]
    ] == turns
    assert [text for window in windows for text in window.targets] == [
        t for _, t in turns[200:]
    ]


def test_handles_nulls_ties_duplicates_and_oversized_turn(spark):
    long_text = "word " * 300_000
    rows = [
        (None, -1, None, None),
        (None, 0, "assistant", "b"),
        (None, 0, "assistant", "b"),
        (None, 0, "user", "a"),
        (None, 1, "system", "late"),
        (None, 1, "system", "late"),
        (None, 2, "assistant", long_text),
        (None, None, "user", "last"),
    ]
    windows = collect_windows(spark, rows[::-1])
    new_turns = [
        turn for window in windows for turn in window.turns[window.repeated_turns :]
    ]
    assert new_turns == [(role or "", text or "") for _, _, role, text in rows]
    assert [window.targets for window in windows if window.over_budget] == [[long_text]]
    assert windows[-1].turns == [("system", "late"), ("user", "last")]


def test_empty_input_returns_no_windows(spark):
    assert collect_windows(spark, []) == []
