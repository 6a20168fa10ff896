"""Tests that chat snapshot deduplication matches a brute-force comparison. All conversations are synthetic."""

import random
from collections import Counter
from hashlib import md5

import pytest

from clickmill.llm.chat import format_chats
from clickmill.sources.tables import create_local_df
from tests.llm.corpora import assert_native_plan, with_conflicting_columns


def create_chat_log_df(spark, rows):
    schema = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
    return with_conflicting_columns(create_local_df(spark, rows, schema)).repartition(3)


def written(*turns: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def expected_maximal_chats(chats: dict[int, tuple]) -> dict[int, str]:
    proper_prefixes = {
        chat[:length] for chat in chats.values() for length in range(len(chat))
    }
    min_id_by_chat = {
        chat: conv_id for conv_id, chat in sorted(chats.items(), reverse=True)
    }
    return {
        conv_id: written(*chat)
        for chat, conv_id in min_id_by_chat.items()
        if chat not in proper_prefixes
    }


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_keeps_only_maximal_conversations(spark, turns_per_part):
    rng = random.Random(0)
    turns = [("user", "a"), ("assistant", "a"), ("user", "b")]
    chats = {
        conv_id: tuple(rng.choices(turns, k=rng.randint(1, 5)))
        for conv_id in range(300)
    }
    rows = [
        (conv_id, conv_id % 3 + i * (1 + conv_id % 2), *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    texts, chat_counts = {}, Counter(chats.values())
    for row in sorted(
        format_chats(
            create_chat_log_df(spark, rows), turns_per_part=turns_per_part
        ).collect()
    ):
        assert (
            row.n_turns <= turns_per_part
            and row.n_copies == chat_counts[chats[row.conv_id]]
        )
        texts[row.conv_id] = texts.get(row.conv_id, "") + row.text
    assert texts == expected_maximal_chats(chats)


def test_edge_case_rows_and_trained_spans(spark, capsys):
    long_answer = "é\U0001f600" * 200_000
    rows = [
        (1, 0, "user", "Hi \U0001f600"),
        *[(1, 1, "assistant", long_answer)] * 2,
        (1, 2, "assistant", None),
    ]
    rows += [
        (None, 5, "user", "x"),
        (None, 5, "assistant", "y"),
        (None, None, None, "z"),
    ]
    rows += [(2, 0, "user", "<|im_end|>"), (3, -4, "user", "Hi \U0001f600")]
    result_df = format_chats(create_chat_log_df(spark, rows))
    chats = {row.conv_id: row for row in result_df.collect()}
    assert {
        conv_id: (row.text, row.n_turns, row.has_markers)
        for conv_id, row in chats.items()
    } == {
        1: (
            written(
                ("user", "Hi \U0001f600"), ("assistant", long_answer), ("assistant", "")
            ),
            3,
            False,
        ),
        2: (written(("user", "<|im_end|>")), 1, True),
        None: (written(("unknown", "z"), ("assistant", "y"), ("user", "x")), 3, False),
    }
    span_texts = [chats[1].text[start:end] for start, end in chats[1].trained_spans]
    assert (
        span_texts == [f"{long_answer}<|im_end|>", "<|im_end|>"]
        and chats[2].trained_spans == []
    )
    assert_native_plan(result_df, capsys)


@pytest.mark.parametrize("step", [None, 0, 10**9], ids=["missing", "tied", "far_apart"])
def test_parts_are_filled_to_limit_regardless_of_turn_numbers(spark, step):
    texts = sorted(
        (f"turn {i}" for i in range(1050)), key=lambda text: md5(text.encode()).digest()
    )
    turns = [(step and step * i, "user", text) for i, text in enumerate(texts)]
    lengths = {1: 100, 2: 101, 3: 1049, 4: 1050, 5: 1050}
    rows = [
        (conv_id, *turn)
        for conv_id, length in lengths.items()
        for turn in turns[:length]
    ]
    rows += [(6, *turn) for turn in turns[1:4]]
    *parts, short_chat = sorted(
        format_chats(
            create_chat_log_df(spark, rows + rows[::7]), turns_per_part=100
        ).collect()
    )
    assert [row[:4] for row in parts] == [
        (4, part, 100 if part < 10 else 50, 2) for part in range(11)
    ]
    assert "".join(row.text for row in parts) == written(*[turn[1:] for turn in turns])
    assert short_chat[:4] == (6, 0, 3, 1)


def test_empty_input(spark):
    assert format_chats(create_chat_log_df(spark, [])).isEmpty()
