"""Training windows of conversations: a turn-aligned text within a token budget, and which of it is a target."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.tokens import text_encoder, tokenizer_file
from vitalframe.llm.words import whole_groups
from vitalframe.operators.sequence import number_within_groups

BUDGET_TOKENS = 2048
#: Turns of the last window that are repeated at the start of the next one, if they take a quarter of the budget at most.
HISTORY_TURNS = 2
#: A system turn is repeated in every window if it takes this share of the budget at most.
SYSTEM_SHARE = 0.25
#: Turns of a conversation that one task cuts into windows.
STRETCH_TURNS = 1024

#: Strings that mark turns in this or another common chat template; texts never hold them unescaped.
CONTROL_STRINGS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_TURN = re.compile(r"<\|im_start\|>((?:[^\\\n]|\\.)*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with a backslash before each backslash and after the first character of each control string."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, with the start and end of the escaped text in it."""
    head = "<|im_start|>" + escape(role).replace("\n", "\\\n") + "\n"
    body = escape(text)
    return f"{head}{body}<|im_end|>\n", len(head), len(head) + len(body)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a formatted window."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def format_conversations(conversations: DataFrame, tokenizer: str | None = None, budget: int = BUDGET_TOKENS) -> DataFrame:
    """Cut conversations (``conv_id``, ``turn``, ``role``, ``text``) into formatted windows of at most ``budget`` tokens.

    Prefix sums of the turns' tokens tell how many whole turns fit. Every window but the first starts with the
    conversation's system turn, if the first turn is one that isn't too long (``SYSTEM_SHARE``), and with up to ``HISTORY_TURNS`` turns of history. Texts of the
    assistant are targets, but only where a turn is new: repeated ones are masked. A turn that doesn't fit by itself gets a
    window of its own, which then exceeds the budget.

    Returns ``conv_id``, ``stretch`` and ``window`` (their order), ``text``, ``repeated`` (turns at the start that
    are repeated), ``tokens``, and ``loss_starts`` and ``loss_ends`` (code points of the targets in ``text``). Null roles and texts
    are empty. Rows are ordered by turn, nulls first, and equal turns by role and text; repeated rows are separate turns.
    Other columns are ignored. A long conversation is cut in stretches, so no task holds a whole one.
    """
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    numbered = number_within_groups(turns, ["conv_id"], ["turn", "role", "text"]).withColumn("position", F.col("position").cast("long"))
    system = numbered.where("position = 1 and role = 'system'").select("conv_id", F.col("text").alias("system"))
    last = numbered.where(F.pmod(F.col("position") - 1, F.lit(STRETCH_TURNS)) >= STRETCH_TURNS - HISTORY_TURNS)
    stretch = F.floor((F.col("position") - 1) / STRETCH_TURNS)
    rows = numbered.withColumn("stretch", stretch).withColumn("history", F.lit(False))
    rows = rows.unionByName(last.withColumn("stretch", stretch + 1).withColumn("history", F.lit(True))).join(system, "conv_id", "left")

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        for table in whole_groups(batches, ["conv_id", "stretch"]):
            conv, stretch = table.column("conv_id").to_numpy(), table.column("stretch").to_numpy()
            cuts = np.flatnonzero((np.diff(conv) != 0) | (np.diff(stretch) != 0)) + 1
            found = []
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(conv)], strict=True):
                group = table.slice(start, end - start).to_pylist()
                formatted = [format_turn(r["role"], r["text"]) for r in group]
                sums = np.cumsum([0, *(len(encoder.encode(text)) for text, _, _ in formatted)])
                opening = format_turn("system", group[0]["system"]) if group[0]["system"] is not None else None
                opening_tokens = len(encoder.encode(opening[0])) if opening else 0
                if opening_tokens > SYSTEM_SHARE * budget:
                    opening = None
                at, number = sum(r["history"] for r in group), 0
                while at < len(group):
                    lead = [opening] if opening and group[at]["position"] > 1 else []
                    room = budget - (opening_tokens if lead else 0)
                    back = at
                    while back > 0 and at - back < HISTORY_TURNS and sums[at] - sums[back - 1] <= budget // 4 and not (lead and group[back - 1]["position"] == 1):
                        back -= 1
                    if sums[at + 1] - sums[back] > room:
                        back = at
                    to = max(at + 1, int(np.searchsorted(sums, sums[back] + room, side="right")) - 1)
                    parts = [*lead, *formatted[back:to]]
                    repeated = len(lead) + at - back
                    places = np.cumsum([0, *(len(text) for text, _, _ in parts)]).tolist()
                    targets = [i for i in range(repeated, len(parts)) if group[at + i - repeated]["role"] == "assistant"]
                    found.append((
                        group[0]["conv_id"], group[0]["stretch"], number, "".join(text for text, _, _ in parts), repeated,
                        int(sums[to] - sums[back]) + (opening_tokens if lead else 0),
                        [places[i] + parts[i][1] for i in targets], [places[i] + parts[i][2] for i in targets],
                    ))
                    at, number = to, number + 1
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names=names)

    names = ["conv_id", "stretch", "window", "text", "repeated", "tokens", "loss_starts", "loss_ends"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    dealt = rows.select(F.col("conv_id").cast("long"), "stretch", "history", "position", "role", "text", "system")
    dealt = dealt.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "position")
    return dealt.mapInArrow(windows, "conv_id long, stretch long, window long, text string, repeated long, tokens long, loss_starts array<long>, loss_ends array<long>")


def describe_windows(windows: DataFrame) -> DataFrame:
    """Read each conversation back from its formatted windows.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line end, text, line end for every turn once),
    ``loss_chars`` and ``loss_sha256`` (of all targets, unescaped, in order), and ``formatted_chars``. The windows of a
    conversation are read one after another, so memory doesn't grow with its length.
    """

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, done = None, None, []
        for batch in batches:
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != conv:
                    if state:
                        done.append((conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))
                    conv, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse_turns(row["text"])[row["repeated"] :]:
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                for start, end in zip(row["loss_starts"], row["loss_ends"], strict=True):
                    target = unescape(row["text"][start:end])
                    state[2] += len(target)
                    state[3].update(target.encode())
                state[4] += len(row["text"])
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done, strict=True))), names=names)
                done = []
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "window")
    return ordered.mapInArrow(describe, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
