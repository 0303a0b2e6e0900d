import random
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from vitalframe.llm.chat import BUDGET_TOKENS, CONTROL_STRINGS, STRETCH_TURNS, describe_windows, escape, format_conversations, format_turn, parse_turns, unescape

SCHEMA = "conv_id long, turn int, role string, text string, window int"


@given(st.lists(st.sampled_from([*CONTROL_STRINGS, "\\", "\n", "<", "|im_end|>", "é", "a"]), max_size=9).map("".join), st.sampled_from(["user", "a\nb", "\\", ""]))
def test_turns_are_read_back(text, role):
    assert unescape(escape(text)) == text and not any(c in escape(text) for c in CONTROL_STRINGS)
    assert parse_turns(format_turn(role, text)[0] * 2) == [(role, text)] * 2


def _described(turns):
    targets = "".join(t or "" for r, t in turns if r == "assistant")
    return len(turns), sha256("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns).encode()).hexdigest(), len(targets), sha256(targets.encode()).hexdigest()


def test_windows_hold_every_turn_once_and_each_target_once(spark):
    rng = random.Random(6)  # made-up turns
    conversations = {i: [("user" if t % 2 else "assistant", "word " * rng.randint(0, 300)) for t in range(n)] for i, n in enumerate([1, 2, 9, 40, STRETCH_TURNS + 30])}
    conversations[7] = [("system", "Be brief."), *conversations[3], ("assistant", "long " * 5000), (None, None), ("user", "end")]
    rows = [(i, t, role, text, 1) for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    windows = format_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) for r in describe_windows(windows).collect()}
    assert found == {i: _described(turns) for i, turns in conversations.items()}
    for r in windows.where("conv_id = 7").collect():
        assert parse_turns(r["text"])[0] == ("system", "Be brief.")
        assert r["tokens"] <= BUDGET_TOKENS or len(parse_turns(r["text"])) == 2


def test_odd_rows(spark):
    conversations = spark.createDataFrame([(None, 1, "user", "a", 1), (2, None, None, None, None), (2, None, "user", "b", 1), (3, 1, "user", "c", 1), (3, 1, "user", "c", 1)], SCHEMA)
    found = {r["conv_id"]: r["n_turns"] for r in describe_windows(format_conversations(conversations)).collect()}
    assert found == {None: 1, 2: 2, 3: 2}
    assert describe_windows(format_conversations(conversations.limit(0))).count() == 0


def test_a_long_system_turn_stands_once(spark):
    turns = [("system", "rule " * 6000)] + [("user", "short") for _ in range(200)]  # made-up turns
    windows = format_conversations(spark.createDataFrame([(1, t, role, text, 1) for t, (role, text) in enumerate(turns)], SCHEMA)).collect()
    assert sum(len(r["text"]) for r in windows) < 2 * sum(len(text) for _, text in turns)
    assert all(r["tokens"] <= BUDGET_TOKENS for r in windows if r["window"]) and len(windows) < 5
