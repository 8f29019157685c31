"""Decoding: reader versions agree with each other, and nested types round-trip."""

import datetime as dt
import json
import struct

from pyspark.sql import functions as F
from alertlake.operators import decode
from alertlake.plans import frames as plans


def same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pinned_version_is_latest_without_site(spark, odd):
    latest = plans.decode_latest(spark, odd).drop("schema_id", "site")
    same(plans.decode_pinned(spark, odd), latest)


def test_narrow_reader_is_a_projection_of_latest(spark, odd):
    latest = plans.decode_latest(spark, odd).select(
        "partition", "offset", "protocol", F.col("dst_port").cast("double").alias("dst_port"))
    same(plans.decode_narrow(spark, odd), latest)


def test_keys_decode_for_plain_key_frames(spark, odd):
    keys = plans.decode_keys(spark, odd)
    assert keys.count() > 0
    assert keys.where(F.col("device_id").isNull()).count() == 0


# A small Avro writer, used only to build test bodies.
def _long(n):
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while n & ~0x7F:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def _str(s):
    b = s.encode("utf-8")
    return _long(len(b)) + b


STATUS = json.dumps({"type": "record", "name": "SensorStatus", "fields": [
    {"name": "device_id", "type": "string"},
    {"name": "reported_at", "type": "long"},
    {"name": "host", "type": {"type": "record", "name": "Host", "fields": [
        {"name": "name", "type": "string"}, {"name": "os", "type": "string"},
        {"name": "cores", "type": "int"}]}},
    {"name": "rule_counts", "type": {"type": "array", "items": "long"}},
    {"name": "tags", "type": {"type": "map", "values": "string"}},
    {"name": "state", "type": {"type": "enum", "name": "State",
                               "symbols": ["UP", "DEGRADED", "DOWN"]}},
    {"name": "fingerprint", "type": {"type": "fixed", "name": "Fingerprint", "size": 8}},
    {"name": "inline_mode", "type": "boolean"},
    {"name": "cpu_load", "type": "float"},
    {"name": "build", "type": ["int", "string"]},
]})


def _status_body(negative_blocks, build):
    items = [5, -3, 1 << 40]
    if negative_blocks:
        block = b"".join(_long(v) for v in items[:2])
        arr = _long(-2) + _long(len(block)) + block + _long(1) + _long(items[2]) + _long(0)
    else:
        arr = _long(3) + b"".join(_long(v) for v in items) + _long(0)
    tags = _long(-1) + _long(len(_str("rack") + _str("r1"))) + _str("rack") + _str("r1") + _long(0)
    union = (_long(0) + _long(build)) if isinstance(build, int) else (_long(1) + _str(build))
    return (_str("snsr-1") + _long(1730000000123) + _str("h1") + _str("linux") + _long(8)
            + arr + tags + _long(1) + bytes(range(8)) + b"\x01" + struct.pack("<f", 0.5) + union)


def test_nested_round_trip(spark):
    frames = [(None, b"\x00" + struct.pack(">i", 20) + _status_body(True, 7), "status", 0, 0),
              (None, b"\x00" + struct.pack(">i", 20) + _status_body(False, "v2"), "status", 0, 1),
              (None, b"\x00" + struct.pack(">i", 20) + _status_body(False, 3)[:-1], "status", 0, 2),
              (None, b"\x00" + struct.pack(">i", 21) + _status_body(False, 3), "status", 0, 3)]
    messages = spark.createDataFrame(
        frames, "key binary, value binary, topic string, partition int, offset bigint")
    catalog = spark.createDataFrame([("sensor-status-value", 1, 20, STATUS)],
                                    "subject string, version int, schema_id int, schema_json string")
    schemas = decode.resolve_subject(catalog, "sensor-status-value")
    rows = {r["offset"]: r for r in decode.decode_topic(
        messages, schemas, None, keep=["offset"]).collect()}
    assert rows[2]["error"] == "bad_body" and rows[3]["error"] == "unknown_schema_id"
    for off, build in ((0, (7, None)), (1, (None, "v2"))):
        r = rows[off]
        assert r["error"] is None
        assert r["device_id"] == "snsr-1" and r["reported_at"] == 1730000000123
        assert tuple(r["host"]) == ("h1", "linux", 8)
        assert r["rule_counts"] == [5, -3, 1 << 40]
        assert r["tags"] == {"rack": "r1"}
        assert r["state"] == "DEGRADED"
        assert bytes(r["fingerprint"]) == bytes(range(8))
        assert r["inline_mode"] is True and r["cpu_load"] == 0.5
        assert tuple(r["build"]) == build


def test_errors_by_sensor_add_up(spark, odd):
    rows = plans.decode_errors_by_sensor(spark, odd).collect()
    errors = plans.frame_errors(spark, odd).groupBy("error").count().collect()
    for e in errors:
        assert sum(r.errors for r in rows if r.error == e["error"]) == e["count"]
    assert len({(r.device_id, r.error) for r in rows}) == len(rows) and all(r.errors <= r.messages for r in rows)
    all_messages = {r.device_id: r.messages for r in rows}
    assert all_messages[None] + sum(v for k, v in all_messages.items() if k) <= plans.unique_alert_messages(spark, odd).count()


def test_outages_against_plain_loop(spark, odd):
    times_of = {r.device_id: set() for r in plans.tables.sensors(spark, odd).collect()}
    for r in plans.decode_nested(spark, odd).select("device_id", "reported_at").collect():
        if r.device_id in times_of:
            times_of[r.device_id].add(r.reported_at)
    end = max(r.timestamp for r in plans.tables.status_frames(spark, odd).select("timestamp").collect())
    end = end.replace(tzinfo=dt.timezone.utc).timestamp() * 1000
    want = set()
    for device, at in times_of.items():
        at = sorted(at)
        want |= {(device, a, b) for a, b in zip(at, at[1:]) if b - a > 3_600_000}
        if not at or end - at[-1] > 3_600_000:
            want.add((device, at[-1] if at else None, None))
    got = plans.sensor_outages(spark, odd).select(
        "device_id", F.unix_millis("silent_from"), F.unix_millis("silent_until")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
