"""Format conversations with a chat template that can be read back exactly.

A turn is written as a start mark, the role, a line break, the text and an end
mark. Texts may contain these marks themselves, so they are escaped. Each turn
is parsed again from the rendered text by a small grammar; as long as the result
differs from the source, the next stronger escape is applied. The reader removes
the same escapes, so nothing is lost.

Turns are sorted by conversation and stream past one at a time. A conversation
of any length therefore needs memory for one turn only.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

START, BREAK, END = "[INST]", "\n", "</s>"
ESCAPE = "\\"
#: What text may not contain as it is, in the order in which escapes are tried.
CONTROL = [END, START, "[/INST]", "<s>"]
_TURN = re.compile(rf"{re.escape(START)}([^\n]*){BREAK}(.*?){re.escape(END)}", re.DOTALL)
_ESCAPED = {ESCAPE: ESCAPE, "-": "", "n": BREAK}


def escape(text: str, controls: list[str]) -> str:
    """Double the escape sign and break up each control string after its first character."""
    text = text.replace(ESCAPE, ESCAPE * 2)
    for control in controls:
        text = text.replace(control, control[0] + ESCAPE + "-" + control[1:])
    return text


def unescape(text: str) -> str:
    """Undo ``escape``, whichever controls it was given."""
    return re.sub(r"\\([\\n-])", lambda found: _ESCAPED[found[1]], text) if ESCAPE in text else text


def parse(rendered: str) -> list[tuple[str, str]] | None:
    """The turns (role, text) in rendered text, or None where it doesn't follow the grammar."""
    turns, at = [], 0
    while at < len(rendered):
        found = _TURN.match(rendered, at)
        if not found or any(control in part for control in CONTROL for part in found.groups()):
            return None
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def render(role: str, text: str) -> str:
    """One turn in the template, with as few kinds of escapes as reading it back needs."""
    for level in range(len(CONTROL) + 1):
        name = escape(role, CONTROL[:level]).replace(BREAK, ESCAPE + "n")
        rendered = f"{START}{name}{BREAK}{escape(text, CONTROL[:level])}{END}"
        if parse(rendered) == [(role, text)]:
            return rendered
    raise ValueError("a turn can't be read back from its rendered text")


def _render_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rendered, starts, lengths = [], [], []
        for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
            turn = render(role or "", text or "")
            start = turn.index(BREAK) + 1 if role == "assistant" else 0
            rendered.append(turn)
            starts.append(start)
            lengths.append(len(turn) - len(END) - start if start else 0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("turn"), pa.array(rendered, pa.string()),
             pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())],
            ["conv_id", "turn", "formatted", "loss_start", "loss_length"])


def format_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, formatted, loss_start and loss_length of every turn.

    The formatted turns of a conversation, joined in order of ``turn``, are its
    training text. The loss covers ``loss_length`` characters from
    ``loss_start``: the text of an assistant turn, nothing of any other. A null
    role or text counts as empty; repeated rows stay; no rows give no rows.
    """
    ids = [turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn")]
    return turns.select("conv_id", "turn", "role", "text").mapInArrow(
        _render_rows, f"conv_id {ids[0]}, turn {ids[1]}, formatted string, loss_start long, loss_length long")


class _Reading:
    """What has been read of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, length: int) -> None:
        for role, text in parse(formatted) or []:
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        learnt = unescape(formatted[start : start + length])
        self.loss.update(learnt.encode())
        self.loss_chars += len(learnt)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def table(done: list[_Reading], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = zip(*[reading.row() for reading in done], strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    now, kind = None, pa.int64()
    for batch in batches:
        done, kind = [], batch.column("conv_id").type
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_length")]
        for conv_id, *turn in zip(*columns, strict=True):
            if now is None or now.conv_id != conv_id:
                done += [now] if now else []
                now = _Reading(conv_id)
            now.add(*turn)
        if done:
            yield table(done, kind)
    if now:
        yield table([now], kind)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation as read back from its formatted turns.

    Turns are read in order of ``turn``, null first, ties by their formatted
    text. Rows with a null conv_id form one conversation.
    """
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(_read_back, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long"))
