"""Decoding topic frames into typed records.

Writer and reader schemas are resolved once, on the driver, from the schema
catalog table (one subject's registered versions).  Frames are
split, keyed and decrypted with built-in expressions; only the Avro body step
runs in Python, inside ``mapInArrow`` so bodies move in Arrow batches and each
task compiles one reader per writer schema id.  Pass-through columns are handed
back as the same Arrow arrays, never converted row by row.

Every decode yields all messages with an ``error`` column (null when decoded):
jobs keep the good rows and quarantine the rest from one pass.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertlake.deploy import ship_package
from alertlake.functions import avro
from alertlake.operators import frames as fr


@dataclass(frozen=True)
class SubjectSchemas:
    """Writer schemas of one subject by id, and the reader schema to decode into."""

    subject: str
    writers: dict
    reader: str

    @property
    def ids(self) -> list[int]:
        return sorted(self.writers)

    @property
    def record_type(self) -> T.StructType:
        return avro.spark_type(avro.parse_schema(self.reader))


def resolve_subject(catalog: DataFrame, subject: str, version: int | None = None,
                    reader: str | None = None) -> SubjectSchemas:
    """Writers and reader of ``subject`` from a catalog snapshot.

    The reader is ``reader`` if given, else ``version``, else the latest version.
    """
    rows = (catalog.where(F.col("subject") == F.lit(subject))
            .select("version", "schema_id", "schema_json").distinct().collect())
    if not rows:
        raise ValueError(f"subject {subject} is not in the schema catalog")
    writers = {r["schema_id"]: r["schema_json"] for r in rows}
    if reader is None:
        wanted = max(r["version"] for r in rows) if version is None else version
        match = [r["schema_json"] for r in rows if r["version"] == wanted]
        if not match:
            raise ValueError(f"subject {subject} has no version {wanted}")
        reader = match[0]
    return SubjectSchemas(subject, writers, reader)


_READ_ERRORS = (avro.AvroError, IndexError, UnicodeDecodeError, struct.error, KeyError,
                TypeError, OverflowError)


def _body_decoder(writers: dict, reader_json: str, keep: list[str], record_arrow):
    """The ``mapInArrow`` function: decode ``body`` of rows whose ``error`` is null.

    Flat records are read by column; what that leaves is read one record at a time.
    """
    import numpy as np
    import pyarrow as pa

    from alertlake.functions.avro_columns import BatchReader

    def reader_of(schema_id):
        try:
            return avro.datum_reader(writers[schema_id], reader_json)
        except (avro.AvroError, ValueError, KeyError):
            return _unreadable

    def run(batches):
        columns, readers = BatchReader(writers, reader_json, record_arrow), {}
        for batch in batches:
            ids, bodies, error = (batch.column(c) for c in ("schema_id", "body", "error"))
            sound = error.is_null().to_numpy(zero_copy_only=False)
            records, done = columns.read(bodies, ids.fill_null(-1).to_numpy(), sound)
            rest = np.flatnonzero(~done)
            if len(rest):
                errors, single = error.to_pylist(), [None] * len(rest)
                for k, i in enumerate(rest.tolist()):
                    if errors[i] is not None:
                        continue
                    sid = ids[i].as_py()
                    if sid not in readers:
                        readers[sid] = reader_of(sid)
                    try:
                        single[k] = readers[sid](bodies[i].as_py())
                    except _READ_ERRORS:
                        errors[i] = fr.BAD_BODY
                place = np.arange(len(done))
                place[rest] = len(done) + np.arange(len(rest))
                records = pa.concat_arrays([records, pa.array(single, type=record_arrow)]).take(pa.array(place))
                error = pa.array(errors, type=pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), records, error],
                                             names=[*keep, "_record", "error"])
    return run


def _unreadable(body):
    raise avro.AvroError("writer schema cannot be read")


def decode_bodies(prepared: DataFrame, schemas: SubjectSchemas, keep: list[str]) -> DataFrame:
    """Decode prepared frames; output ``keep`` columns, the record fields, ``error``.

    ``prepared`` comes from ``frames.prepare_frames``.  ``keep`` columns must
    not share names with the record's fields.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    record_type = schemas.record_type
    record_arrow = to_arrow_schema(T.StructType([T.StructField("r", record_type)])).field("r").type
    inputs = list(dict.fromkeys([*keep, "schema_id", "body", "error"]))
    out_schema = T.StructType(
        [prepared.schema[k] for k in keep]
        + [T.StructField("_record", record_type), T.StructField("error", T.StringType())])
    ship_package(prepared.sparkSession)
    fn = _body_decoder(dict(schemas.writers), schemas.reader, keep, record_arrow)
    decoded = prepared.select(*inputs).mapInArrow(fn, out_schema)
    return decoded.select(*keep, "_record.*", "error")


def decode_topic(messages: DataFrame, schemas: SubjectSchemas, keys: DataFrame | None,
                 keep: list[str], column: str = "value") -> DataFrame:
    """Prepare and decode one frame column of ``messages`` (all rows, with ``error``)."""
    prepared = fr.prepare_frames(messages, keys, schemas.ids, column)
    return decode_bodies(prepared, schemas, keep)


def decoded_only(decoded: DataFrame) -> DataFrame:
    """The decodable rows, without the ``error`` column."""
    return decoded.where(F.col("error").isNull()).drop("error")
