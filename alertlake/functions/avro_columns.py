"""Avro bodies of flat records read field by field for a whole Arrow batch.

Message topics carry flat records of texts and whole numbers.  Their bodies lie one after the
other in the batch's buffer, so NumPy reads one field of all messages at once, given where each
message has got to.  A body that this reading isn't sure about (damaged, or with a number of ten
bytes) is left to ``avro.datum_reader``, which alone decides what an error is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from alertlake.functions import avro


@dataclass(frozen=True)
class Step:
    """One writer field: its place in the reader's record (None: skipped), type and null branch (None: never null)."""

    name: str | None
    kind: str
    null_branch: int | None
    may_be_null: bool


def _one_kind(node) -> tuple[str, int | None] | None:
    """Type and null branch of a text or whole number, alone or in a union with null."""
    branches = node if isinstance(node, list) else [node]
    kinds = [b for b in branches if b in ("string", "int", "long", "float", "double")]
    if len(kinds) != 1 or len(branches) > 2 or len(branches) == 2 and "null" not in branches:
        return None
    return kinds[0], branches.index("null") if len(branches) == 2 else None


def flat_steps(writer_json: str, reader_json: str) -> list[Step] | None:
    """How to read the writer's fields in order; None if the records aren't flat enough."""
    try:
        writer, reader = avro.parse_schema(writer_json), avro.parse_schema(reader_json)
        if not avro.same_record(writer, reader):
            return None
        pairs, missing = avro.matched_fields(writer, reader)
    except (avro.AvroError, ValueError, KeyError):
        return None
    if any(f.get("default", "") is not None for f in missing):
        return None
    steps = []
    for own, wanted in pairs:
        kind, target = _one_kind(own["type"]), _one_kind((wanted or own)["type"])
        if kind is None or target is None or kind[0] in ("float", "double"):
            return None
        if kind[0] != target[0] and (kind[0] == "string" or target[0] in ("string", "int")):
            return None
        steps.append(Step(wanted and wanted["name"], kind[0], kind[1], target[1] is not None))
    return steps


def _numbers(data: np.ndarray, at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers that start at ``at``, where they stop, and whether each lies before ``end`` and has at most nine bytes."""
    byte = data.take(at, mode="clip")
    value, at = (byte & 127).astype(np.int64), at + 1
    more, shift = np.flatnonzero(byte > 127), 7
    while len(more) and shift < 63:
        byte = data.take(at[more], mode="clip")
        value[more] |= (byte & 127).astype(np.int64) << shift
        at[more] += 1
        more, shift = more[byte > 127], shift + 7
    sure = at <= end
    sure[more] = False
    return (value >> 1) ^ -(value & 1), at, sure


def _texts(data: pa.Buffer, begin: np.ndarray, length: np.ndarray, present: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The texts at ascending places of a buffer, and the rows whose bytes aren't UTF-8."""
    edges = np.stack((begin, begin + length), axis=1).ravel()
    between = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), data])
    return _decoded(between.take(pa.array(np.arange(0, len(edges), 2), mask=~present)))


def _decoded(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Bytes as strings, and the rows that aren't UTF-8 (null there), which are found by halving."""
    try:
        return texts.cast(pa.string()), np.empty(0, np.int64)
    except pa.ArrowInvalid:
        half = len(texts) // 2
        if not half:
            return pa.nulls(1, pa.string()), np.zeros(1, np.int64)
        (left, wrong), (right, more) = _decoded(texts[:half]), _decoded(texts[half:])
        return pa.concat_arrays([left, right]), np.concatenate((wrong, more + half))


class BatchReader:
    """Reads the flat records of Arrow batches into the reader's record type."""

    def __init__(self, writers: dict[int, str], reader_json: str, record_type: pa.StructType):
        self.steps = {i: flat_steps(w, reader_json) for i, w in writers.items()}
        self.record_type = record_type

    def read(self, bodies: pa.Array, ids: np.ndarray, wanted: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """A record per row, and which of them were read; the others hold no meaningful values.

        ``ids`` names each row's writer schema, and only ``wanted`` rows are tried.
        """
        n, fields = len(bodies), list(self.record_type)
        bodies = bodies.cast(pa.large_binary())
        _, edges, buffer = bodies.buffers()
        done = np.zeros(n, bool)
        if not n or not buffer or not any(self.steps.get(i) for i in np.unique(ids[wanted]).tolist()):
            return pa.nulls(n, self.record_type), done
        data = np.frombuffer(buffer, np.uint8)
        edges = np.frombuffer(edges, np.int64)[bodies.offset:bodies.offset + n + 1]
        present = {f.name: np.zeros(n, bool) for f in fields}
        first = {f.name: edges[:-1].copy() for f in fields}  # a text's first byte, or a number
        length = {f.name: np.zeros(n, np.int64) for f in fields if pa.types.is_string(f.type) or pa.types.is_large_string(f.type)}
        for i in np.unique(ids[wanted]).tolist():
            rows = np.flatnonzero(wanted & (ids == i))
            if not self.steps.get(i):
                continue
            at, end = edges[rows], edges[rows + 1]
            sure = np.ones(len(rows), bool)
            for step in self.steps[i]:
                here = np.ones(len(rows), bool)
                if step.null_branch is not None:
                    branch, at, ok = _numbers(data, at, end)
                    here = branch != step.null_branch
                    sure &= ok & (branch >= 0) & (branch <= 1) & (here | step.may_be_null)
                value, after, ok = _numbers(data, at, end)
                if step.kind == "string":
                    ok &= (value >= 0) & (value <= end - after)
                    size = np.where(ok & here, value, 0)
                    value = np.minimum(np.where(here, after, at), end)
                    after = after + size
                    if step.name is None:
                        sure[_texts(buffer, value, np.where(sure, size, 0), here)[1]] = False
                    else:
                        length[step.name][rows] = size
                elif step.kind == "int":
                    ok &= (value >= -2**31) & (value < 2**31)
                sure &= ok | ~here
                at = np.minimum(np.where(here, after, at), end)
                if step.name is not None:
                    first[step.name][rows], present[step.name][rows] = value, here
            done[rows] = sure & (at == end)
        columns = []
        for f in fields:
            if f.name in length:
                column, wrong = _texts(buffer, first[f.name], np.where(done, length[f.name], 0), present[f.name])
                done[wrong] = False
            else:
                column = pa.array(first[f.name], mask=~present[f.name])
                if pa.types.is_floating(f.type):
                    column = pa.array(first[f.name].astype(np.float64), mask=~present[f.name])
                elif pa.types.is_int32(f.type):
                    column = pa.array(np.where(done, first[f.name], 0), mask=~present[f.name])
            columns.append(column.cast(f.type))
        return pa.StructArray.from_arrays(columns, fields=fields), done
