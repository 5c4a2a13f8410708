"""Test that chat windows respect the token budget and cover each turn and target exactly once."""

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from signyard.llm import chat, queries
from signyard.sources.workspace import materialize
from tests.llm.corpus import generate_words, tokenizer_path, with_conflicting_columns
from tests.support import make_df, collect_rows, sample_dir, read_sample_rows, values

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BUDGET, HISTORY_TOKENS, HISTORY_TURNS = 160, 50, 2
_rng = random.Random(4)
# All conversations, including their control strings, are synthetic test data.
CONVERSATIONS = {
    1: [("system", "Be brief.")]
    + [
        (
            ("user", "assistant")[turn % 2],
            " ".join(generate_words(turn, _rng.choice([0, 1, 3, 9, 30, 80]))),
        )
        for turn in range(300)
    ],
    2: [("user", "Hi"), ("assistant", "a ### b")],
    3: [
        ("odd:\n### role\\", "\\### Assistant: </turn> ok"),
        ("assistant", "\\h \\\\b ##### </turn>\n### user:\n😀 </tu</turn>rn>\\"),
        (None, None),
        ("assistant", None),
        ("system", "late"),
    ],
    4: [("system", "Alone.")],
    5: [("system", "long " * 400), ("user", "a"), ("assistant", "word " * 50_000)],
    None: [("assistant", "no id")],
}
TIED_TURNS = [
    (0, "assistant", "b"),
    (0, "assistant", "b"),
    (0, "user", "a"),
    (None, "assistant", "a"),
]


@pytest.fixture(scope="module")
def windows(spark):
    rows = [
        (k, 3 * i, *turn)
        for k, turns in CONVERSATIONS.items()
        for i, turn in enumerate(turns)
    ]
    rows += [(6, *row) for row in TIED_TURNS]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows[::-1], TURNS_SCHEMA), "place", "tokens", "conv"
    )
    return materialize(
        chat.format_conversations(turns_df, BUDGET, HISTORY_TOKENS, HISTORY_TURNS)
    )


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_each_turn_and_target_round_trips_exactly_once(windows):
    expected = {}
    for conv_id, turns in (
        CONVERSATIONS | {6: [row[1:] for row in TIED_TURNS]}
    ).items():
        targets = [text or "" for role, text in turns if role == "assistant"]
        turns_digest = digest(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        expected[conv_id] = (
            len(turns),
            turns_digest,
            sum(map(len, targets)),
            digest(targets),
        )
    columns = "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    assert values(chat.audit(windows), "conv_id", *columns) == expected


def test_short_conversation_renders_as_single_window(windows):
    [window] = collect_rows(windows.filter("conv_id = 2"))
    assert window["text"] == "### user:\nHi</turn>\n### assistant:\na \\h b</turn>\n"
    assert window["loss_spans"] == [{"start": 35, "length": 6}]


def test_only_single_turn_windows_may_exceed_budget(windows):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for window in collect_rows(chat.parse_windows(windows)):
        assert window["n_tokens"] == len(tokenizer.encode(window["text"]))
        assert window["over_budget"] == (window["n_tokens"] > BUDGET)
        if window["over_budget"]:
            assert len(window["turns"]) == 1 and window["n_context"] <= 1


def test_later_windows_repeat_system_turn_and_recent_history(windows):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    prior_turns = []
    history_lengths = []
    for window in collect_rows(windows.filter("conv_id = 1").orderBy("first_turn")):
        turns = [
            turn + chat.TURN_END for turn in window["text"].split(chat.TURN_END)[:-1]
        ]
        assert turns[0] == "### system:\nBe brief.</turn>\n"
        assert window["first_turn"] == len(prior_turns) + 1
        history = turns[1 : window["n_context"]]
        assert history == prior_turns[len(prior_turns) - len(history) :]
        assert len(tokenizer.encode("".join(history))) <= HISTORY_TOKENS
        prior_turns += turns[window["n_context"] :]
        history_lengths.append(len(history))
    assert set(history_lengths) == {0, 1, HISTORY_TURNS}


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.audit(
            chat.format_conversations(make_df(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )


def test_sample_windows_cover_all_turns_within_budget(spark):
    data_dir = sample_dir("sf0.001")
    windows = collect_rows(chat.parse_windows(queries.chat_windows(spark, data_dir)))
    assert sum(len(row["turns"]) for row in windows) == len(
        read_sample_rows(data_dir, "conversations")
    )
    assert max(row["n_tokens"] for row in windows) <= 2048


def test_windows_match_sequential_reference(windows):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    turns = (
        chat.TURN_START + r + chat.ROLE_END + t + chat.TURN_END
        for r, t in CONVERSATIONS[1]
    )
    system_size, *sizes = (
        len(tokenizer.encode(turn, add_special_tokens=False)) for turn in turns
    )
    sizes, capacity, expected = [0, *sizes], BUDGET - system_size, {}
    start, boundary = 0, capacity
    while start < len(sizes):
        end = max(end for end in range(len(sizes) + 1) if sum(sizes[:end]) <= boundary)
        if sum(sizes[start:end]) > capacity:
            end = start + 1
        else:
            boundary += capacity - HISTORY_TOKENS
        if start < end:
            history_budget = min(HISTORY_TOKENS, capacity - sum(sizes[start:end]))
            n_history = sum(
                sum(sizes[i:start]) <= history_budget for i in range(1, start)
            )
            expected[start + 1], start = (
                min(n_history, HISTORY_TURNS) + (start > 0),
                end,
            )
    assert values(windows.filter("conv_id = 1"), "first_turn", "n_context") == expected
