"""Reading flat records by column gives what reading them one by one gives."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import types as T
from alertlake.functions.avro_columns import BatchReader


def _schema(*fields) -> str:
    return json.dumps({"type": "record", "name": "alert", "fields": [
        {"name": n, "type": t, **({"default": None} if isinstance(t, list) and t[0] == "null" else {})} for n, t in fields]})


WRITERS = {
    1: _schema(("name", "string"), ("port", "long"), ("note", ["string", "null"])),
    2: _schema(("port", ["null", "long"]), ("extra", "string"), ("name", ["null", "string"]), ("size", "int")),
    3: _schema(("name", "string"), ("port", "long"), ("tags", {"type": "array", "items": "string"})),
}
READERS = [WRITERS[1], WRITERS[2], _schema(("name", ["null", "string"]), ("port", ["null", "double"])),
           _schema(("port", ["null", "float"]), ("missing", ["null", "string"]))]


def _number(n: int) -> bytes:
    n, out = (n << 1) ^ (n >> 63), bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _body(rng: random.Random, writer: int) -> bytes:
    text = lambda: (lambda b: _number(len(b)) + b)(rng.choice(["", "a", "tcp", "é" * 70, "x" * 300]).encode())
    long = lambda: _number(rng.choice([0, -1, 80, 2**31, 2**62, -2**63, 2**63 - 1]))
    if writer == 1:
        return text() + long() + rng.choice([b"\x00" + text(), b"\x02"])
    if writer == 2:
        return rng.choice([b"\x00", b"\x02" + long()]) + text() + rng.choice([b"\x00", b"\x02" + text()]) + _number(rng.choice([5, -7, 2**31]))
    return text() + long() + b"\x00"


def _damaged(rng: random.Random, body: bytes) -> bytes:
    at, body = rng.randrange(len(body) + 1), bytearray(body)
    rng.choice([lambda: body.insert(at, rng.randrange(256)), lambda: body.__delitem__(slice(at, None)),
                lambda: body.__setitem__(slice(at, at + 1), bytes([rng.randrange(256)]))])()
    return bytes(body)


def test_empty_batches():
    record = pa.struct([("name", pa.string()), ("port", pa.int64()), ("note", pa.string())])
    for bodies in ([], [None, None], [b"", b""]):
        n = len(bodies)
        records, done = BatchReader(WRITERS, WRITERS[1], record).read(pa.array(bodies, pa.binary()), np.ones(n, np.int64), np.ones(n, bool))
        assert len(records) == n and not done.any()
