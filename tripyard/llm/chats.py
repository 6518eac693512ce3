"""Conversations as token ids for training, with a mask of the tokens to learn from.

A turn is ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line
break.  The two marks are ids of their own above the vocabulary, and every segment
between them is encoded by itself, so no text can ever produce a mark.  Where a
text holds ``<|``, it gets a backslash before the bar (and one more where there are
some), so that the formatted conversation can also be written out and read back.

Turns are encoded where they are read.  Only then do those of a conversation come
together, sorted, and they are joined as they pass, in pieces of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.llm.tables import add_columns

START, END = "<|im_start|>", "<|im_end|>"
BATCH_TOKENS = 1 << 20


def escape(text: str) -> str:
    """Break up control strings; no ``<|`` is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _header(role: str) -> str:
    return escape(role.replace("\\", r"\\").replace("\n", r"\n")) + "\n"


def _role(header: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(header[:-1]))


def _reserved(vocabulary) -> tuple[int, int]:
    """The ids of the two marks, the first that no token has."""
    return len(vocabulary.lengths), len(vocabulary.lengths) + 1


def _lists(parts: list[np.ndarray], dtype) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, dtype), *parts])))


def _encoded(vocabulary):
    """The ids of each turn, and where its text starts and ends among them."""

    def run(turns: pa.Array) -> list[pa.Array]:
        start, end = _reserved(vocabulary.value)
        encode = vocabulary.value.encode
        after = np.concatenate([[end], encode("\n")])
        ids, first, last = [], [], []
        for role, text in zip(turns.field("role").to_pylist(), turns.field("text").to_pylist()):
            before = np.concatenate([[start], encode(_header(role or ""))])
            said = encode(escape(text or ""))
            ids.append(np.concatenate([before, said, after]).astype(np.int32))
            first.append(len(before))
            last.append(len(before) + len(said))
        return [_lists(ids, np.int32), pa.array(first, pa.int32()), pa.array(last, pa.int32())]

    return run


def _joined(batches: Iterator[pa.RecordBatch], most_tokens: int) -> Iterator[pa.RecordBatch]:
    """Join sorted turns to conversations, in pieces that end with a turn."""
    names = ["conv_id", "piece", "n_turns", "token_ids", "loss_mask"]
    done, held, turns, size, current, piece, kind = [], 0, [], 0, None, 0, None

    def close():
        ids = np.concatenate([t[0] for t in turns])
        at = np.cumsum([0] + [len(t[0]) for t in turns[:-1]])
        # +1 where text to learn starts and -1 where it ends: the running sum is the mask.
        change = np.zeros(len(ids) + 1, np.int8)
        spans = np.array([(a + t[1], a + t[2]) for a, t in zip(at, turns) if t[3] and t[2] > t[1]], np.int64).reshape(-1, 2)
        change[spans[:, 0]] += 1
        change[spans[:, 1]] -= 1
        done.append((current, piece, len(turns), ids, np.cumsum(change[:-1], dtype=np.int8) > 0))

    def emit() -> pa.RecordBatch:
        convs, pieces, counts, ids, masks = zip(*done)
        done.clear()
        columns = [pa.array(convs, kind), pa.array(pieces, pa.int32()), pa.array(counts, pa.int32()), _lists(ids, np.int32), _lists(masks, bool)]
        return pa.RecordBatch.from_arrays(columns, names=names)

    for batch in batches:
        kind = batch.column("conv_id").type
        rows = zip(batch.column("conv_id").to_pylist(), batch.column("_ids"), *(batch.column(c).to_pylist() for c in ("_first", "_last", "_learned")))
        for conv, ids, first, last, learned in rows:
            if turns and (conv != current or size >= most_tokens):
                close()
                held += size
                piece = piece + 1 if conv == current else 0
                turns, size = [], 0
                if held >= BATCH_TOKENS:
                    yield emit()
                    held = 0
            current = conv
            turns.append((ids.values.to_numpy(), first, last, learned))
            size += len(turns[-1][0])
    if turns:
        close()
    if done:
        yield emit()


def format_chats(turns: DataFrame, vocabulary, learned: tuple[str, ...] = ("assistant",), most_tokens: int = 1 << 20) -> DataFrame:
    """One row for each conversation: its token ids and which of them to learn from.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    left out.  ``vocabulary`` is a broadcast :class:`~tripyard.llm.byte_pairs.Vocabulary`.
    Returns ``conv_id``, ``piece``, ``n_turns``, ``token_ids`` and ``loss_mask``,
    which is true for the texts of the ``learned`` roles and nothing else.

    Turns come in order of ``turn``, those without a number first and equal numbers
    in order of their token ids; repeated rows stay.  A null role or text is empty,
    and turns without a ``conv_id`` form one conversation.  A row is
    closed with the turn that brings it to ``most_tokens``; longer conversations have
    several, numbered by ``piece`` from 0, which follow each other in one partition.
    """
    one = turns.select("conv_id", "turn", F.col("role").isin(*learned).alias("_learned"), F.struct("role", "text").alias("_said"))
    encoded = add_columns(one, "_said", "_ids array<int>, _first int, _last int", _encoded(vocabulary)).drop("_said")
    ordered = encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "_ids")
    fields = [T.StructField("conv_id", turns.schema["conv_id"].dataType), *T.StructType.fromDDL(
        "piece int, n_turns int, token_ids array<int>, loss_mask array<boolean>")]
    return ordered.mapInArrow(lambda batches: _joined(batches, most_tokens), T.StructType(fields))


def read_turns(ids: np.ndarray, mask: np.ndarray, vocabulary) -> Iterator[tuple[str, str, str, int]]:
    """Each turn of formatted ids: its role, its text, the text to learn from, and its length when written out."""
    start, end = _reserved(vocabulary)
    text = lambda tokens: vocabulary.decode(tokens).tobytes().decode()
    newline = len(vocabulary.encode("\n"))
    for a, b in zip(np.flatnonzero(ids == start) + 1, np.flatnonzero(ids == end)):
        header, said = text(ids[a:b]).split("\n", 1)
        learned = ids[a:b][mask[a:b]]
        length = len(START) + len(header) + 1 + len(said) + len(END) + len(text(ids[b + 1 : b + 1 + newline]))
        yield _role(header + "\n"), unescape(said), unescape(text(learned)), length


def _digested(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = None
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

        def finished(rows, kind) -> pa.RecordBatch:
            columns = list(zip(*((c, n, every.hexdigest(), chars, loss.hexdigest(), total) for c, n, every, chars, loss, total in rows)))
            return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *map(pa.array, columns[1:])], names=names)

        for batch in batches:
            rows = []
            for conv, piece, ids, mask in zip(*(batch.column(c) for c in ("conv_id", "piece", "token_ids", "loss_mask"))):
                if piece.as_py() == 0:
                    if row:
                        rows.append(row)
                    row = [conv.as_py(), 0, sha256(), 0, sha256(), 0]
                for role, text, learned, length in read_turns(ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False), vocabulary.value):
                    row[2].update(f"{role}\n{text}\n".encode())
                    row[4].update(learned.encode())
                    row[1], row[3], row[5] = row[1] + 1, row[3] + len(learned), row[5] + length
            kind = batch.column("conv_id").type
            if rows:
                yield finished(rows, kind)
        if row:
            yield finished([row], kind)

    return run


def chat_digests(formatted: DataFrame, vocabulary) -> DataFrame:
    """Read formatted conversations back and digest what they say, to compare with the turns they came from.

    ``formatted`` comes straight from :func:`format_chats`.  For each conversation:
    ``n_turns``; ``turns_sha256`` of role, line break, text and line break of all
    turns; ``loss_chars`` and ``loss_sha256`` of the text to learn from; and
    ``formatted_chars``, the length when written out.
    """
    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    fields = [T.StructField("conv_id", formatted.schema["conv_id"].dataType), *T.StructType.fromDDL(schema)]
    return formatted.mapInArrow(_digested(vocabulary), T.StructType(fields))
