"""Chat transcripts as training text, assembled column by column.

Each turn becomes ``<|im_start|>role\\n text <|im_end|>\\n``. For a batch of turns the
lengths of all segments give their offsets, and headers, texts and ends are then
copied into one Arrow buffer. A control string inside a text gets a backslash
after its ``<`` (one more if it has some), so it can't end a turn and reads back as
it was.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfwise.llm.words import text_bytes

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
FORMATTED = "conv_id long, part int, formatted string, loss_begin array<int>, loss_end array<int>"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
_ESCAPED = re.compile(r"<\\(\\*\|im_(?:start|end)\|>)")
_ROLE_ESCAPES = {"\\\\": "\\", "\\n": "\n", "\\p": "|"}


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*\|im_(?:start|end)\|>)", r"<\\\1")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def _role_names(roles: pa.Array) -> pa.Array:
    for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("|", "\\p")):
        roles = pc.replace_substring(roles, plain, escaped)
    return roles


def assemble(roles: pa.Array, texts: pa.Array, breaks: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """One string for each run of turns that begins at ``breaks``, and where every turn's text
    begins and ends in its string, in bytes."""
    heads = pc.binary_join_element_wise(START, _role_names(roles), "\n", "")
    ends = pa.array([END] * len(texts), pa.string())
    columns = [text_bytes(c) for c in (heads, escape(texts), ends)]
    lengths = np.stack([np.diff(offsets) for _, offsets in columns], axis=1)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    buffer = np.empty(offsets[-1], np.uint8)
    for k, (data, source) in enumerate(columns):
        move = np.repeat(offsets[k:-1:3] - source[:-1], lengths[:, k])
        buffer[np.arange(source[0], source[-1]) + move] = data[source[0]:source[-1]]
    rows = offsets[::3][np.append(breaks, len(texts))]
    strings = pa.LargeStringArray.from_buffers(len(breaks), pa.py_buffer(rows.astype(np.int64)), pa.py_buffer(buffer))
    base = np.repeat(rows[:-1], np.diff(np.append(breaks, len(texts))))
    return strings.cast(pa.string()), offsets[1::3] - base, offsets[2::3] - base


def _format(batches):
    last, part = None, 0
    for batch in batches:
        if not len(batch):
            continue
        conv = batch["conv_id"].to_numpy(zero_copy_only=False)
        breaks = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
        roles, texts = (batch[k].fill_null("") for k in ("role", "text"))
        strings, begin, end = assemble(roles, texts, breaks)
        learned = np.flatnonzero(pc.equal(roles, LEARNED_ROLE).to_numpy(zero_copy_only=False))
        lists = pa.array(np.searchsorted(learned, np.append(breaks, len(conv))), pa.int32())
        parts = np.zeros(len(breaks), np.int32)
        parts[0] = part + 1 if conv[0] == last else 0
        last, part = conv[-1], int(parts[-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(conv[breaks]), pa.array(parts), strings,
             *(pa.ListArray.from_arrays(lists, pa.array(x[learned].astype(np.int32))) for x in (begin, end))],
            ["conv_id", "part", "formatted", "loss_begin", "loss_end"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as one training text per conversation.

    Turns follow ``turn``; equal ones follow role and text. A null role or text is
    empty; rows without conv_id belong to no conversation and are left out. The
    loss mask covers the texts of the assistant: bytes ``loss_begin`` to ``loss_end``
    of ``formatted``. A very long conversation continues in further rows, numbered
    by ``part`` and cut between turns, so that no task holds it whole; rows of a
    conversation stand together, in order.
    """
    return (turns.where("conv_id is not null")
            .selectExpr("cast(conv_id as long) conv_id", "cast(turn as long) turn", "cast(role as string) role",
                        "cast(text as string) text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(_format, FORMATTED))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text, control strings as they were."""
    role = lambda name: re.sub(r"\\[\\np]", lambda m: _ROLE_ESCAPES[m[0]], name)
    return [(role(name), unescape(text)) for name, text in _TURN.findall(formatted)]


def _digest(batches):
    open_id, state = None, None

    def row():
        n, turns, chars, loss, total = state
        return open_id, n, turns.hexdigest(), chars, loss.hexdigest(), total

    for batch in batches:
        done = []
        for item in batch.to_pylist():
            if state is None or item["conv_id"] != open_id:
                if state:
                    done.append(row())
                open_id, state = item["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in read_turns(item["formatted"]):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
            data = item["formatted"].encode()
            for begin, end in zip(item["loss_begin"], item["loss_end"], strict=True):
                text = unescape(data[begin:end].decode())
                state[2] += len(text)
                state[3].update(text.encode())
            state[4] += len(item["formatted"])
        yield _digest_rows(done)
    if state:
        yield _digest_rows([row()])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: per conversation its number of turns, SHA-256
    of its turns, characters and SHA-256 of all text under the loss mask, and the formatted
    length. A digest runs over a conversation in order, so its rows pass one task one by one."""
    return format_conversations(turns).mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
