"""Byte-level slicing of schema-registry message frames, as column expressions.

Frame layout (offsets 0-based): byte 0 is the magic byte; bytes 1-4 hold the
writer schema id, big-endian and signed; a plain frame (magic 0) continues with
the Avro body; an encrypted frame (magic 2 or 3) continues with a 184-byte
wrapped data key and then the AES ciphertext of the body.  Spark's
``substring`` is 1-based, so byte ``i`` is position ``i + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_MAGIC = 0
ENCRYPTED_MAGICS = (2, 3)
HEADER_BYTES = 5
WRAPPED_KEY_BYTES = 184
ENCRYPTED_HEADER_BYTES = HEADER_BYTES + WRAPPED_KEY_BYTES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unsigned(b: Column) -> Column:
    """Big-endian unsigned value of a short binary, as a long."""
    return F.conv(F.hex(b), 16, 10).cast("bigint")


def magic(value: Column | str) -> Column:
    """Byte 0 as 0-255; null for a null or empty value."""
    v = _col(value)
    return F.when(F.length(v) >= 1, _unsigned(F.substring(v, 1, 1)).cast("int"))


def schema_id(value: Column | str) -> Column:
    """Bytes 1-4 as a big-endian signed 32-bit id; null under 5 bytes."""
    v = _col(value)
    u = _unsigned(F.substring(v, 2, 4))
    signed = F.when(u >= F.lit(2 ** 31), u - F.lit(2 ** 32)).otherwise(u)
    return F.when(F.length(v) >= HEADER_BYTES, signed.cast("int"))


def is_encrypted(value: Column | str) -> Column:
    return magic(value).isin(*ENCRYPTED_MAGICS)


def wrapped_key(value: Column | str) -> Column:
    """Bytes 5-188 of an encrypted frame long enough to hold them, else null."""
    v = _col(value)
    return F.when(is_encrypted(v) & (F.length(v) >= ENCRYPTED_HEADER_BYTES),
                  F.substring(v, HEADER_BYTES + 1, WRAPPED_KEY_BYTES))


def body(value: Column | str) -> Column:
    """The bytes after the header: the Avro body, or the ciphertext if encrypted."""
    v = _col(value)
    n = F.length(v)
    plain = (magic(v) == PLAIN_MAGIC) & (n >= HEADER_BYTES)
    enc = is_encrypted(v) & (n >= ENCRYPTED_HEADER_BYTES)
    return (F.when(plain, F.substring(v, HEADER_BYTES + 1, n - HEADER_BYTES))
            .when(enc, F.substring(v, ENCRYPTED_HEADER_BYTES + 1, n - ENCRYPTED_HEADER_BYTES)))


def plain_frame(value: Column | str, plain_body: Column) -> Column:
    """A plain frame: magic 0, the original id bytes, then ``plain_body``."""
    v = _col(value)
    return F.concat(F.unhex(F.lit("00")), F.substring(v, 2, 4), plain_body)
