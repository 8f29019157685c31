"""Frame jobs: DuckDB checks on the landed topics, and hand-built wire vectors."""

import json

import pytest
from pyspark.sql import functions as F
from alertlake.operators import decode
from alertlake.operators import frames as fr
from alertlake.plans import frames as plans
from tests.helpers import assert_same_rows

CASES = [
    (plans.frames_split, plans.FRAMES_SPLIT_SQL),
    (plans.data_key_resolution, plans.DATA_KEY_RESOLUTION_SQL),
    (plans.schema_latest, plans.SCHEMA_LATEST_SQL),
    (plans.duplicate_messages, plans.DUPLICATE_MESSAGES_SQL),
    (plans.data_key_check, plans.DATA_KEY_CHECK_SQL),
    (plans.partition_offsets, plans.PARTITION_OFFSETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale, request):
    folder = request.getfixturevalue("sf001" if scale == "sf0.01" else "odd")
    assert_same_rows(job(spark, folder), folder, sql)


# An alert record written by the Apache Avro Java library (schema: ALERT_V1).
BODY = bytes.fromhex(
    "22313532363534373239352e3938373635340473310654435008495076342230323a30303a30303a30303a"
    "30303a30312230323a30303a30303a30303a30303a3032123139322e302e322e31183139382e35312e3130"
    "302e32808006a001087363616e060482897a0202")
# BODY encrypted with AES-128 ECB PKCS#5 under the made-up test key below.
CIPHERTEXT = bytes.fromhex(
    "ef52af470278a71fd048734a09a6ebc859270cf8c54a5369589467369c7222833915d583385c0c9cb7d19e"
    "b1c1570f6f1b2c1f3517df55b3f1e2d19b78571618cf09cb0d386766ba72b02ddaf389af0c8881022aca20"
    "107e57d0ced4fe34c399a3692ebf2f1bccf5b1ff4751d92ef7d0")
TEST_KEY = b"0123456789abcdef"  # made up for the test
WRAPPED = bytes(range(184))
RECORD = {"timestamp": "1526547295.987654", "device_id": "s1", "protocol": "TCP",
          "ip_type": "IPv4", "src_mac": "02:00:00:00:00:01", "dest_mac": "02:00:00:00:00:02",
          "src_ip": "192.0.2.1", "dest_ip": "198.51.100.2", "src_port": 49152, "dst_port": 80,
          "alert_msg": "scan", "classification": 3, "priority": 2, "sig_id": 1000001,
          "sig_gen": 1, "sig_rev": 1}
_FIELDS = [("timestamp", "string"), ("device_id", "string"), ("protocol", "string"),
           ("ip_type", "string"), ("src_mac", "string"), ("dest_mac", "string"),
           ("src_ip", "string"), ("dest_ip", "string"), ("src_port", "long"), ("dst_port", "long"),
           ("alert_msg", "string"), ("classification", "long"), ("priority", "long"),
           ("sig_id", "long"), ("sig_gen", "long"), ("sig_rev", "long")]
ALERT_V1 = json.dumps({"type": "record", "name": "Alert",
                       "fields": [{"name": n, "type": t} for n, t in _FIELDS]})
ALERT_V3 = json.dumps({"type": "record", "name": "Alert", "fields": [
    {"name": n, "type": (["null", t] if n in ("src_port", "dst_port") else t),
     **({"default": None} if n in ("src_port", "dst_port") else {})} for n, t in _FIELDS]
    + [{"name": "site", "type": ["null", "string"], "default": None}]})

ID1 = b"\x00\x00\x00\x01"
VECTORS = [
    # (offset, value, expected error)
    (0, b"\x00" + ID1 + BODY, None),
    (1, b"\x02" + ID1 + WRAPPED + CIPHERTEXT, None),
    (2, b"\x03" + ID1 + WRAPPED + CIPHERTEXT, None),
    (3, None, fr.SHORT_FRAME),
    (4, b"", fr.SHORT_FRAME),
    (5, b"\x00\x00\x01", fr.SHORT_FRAME),
    (6, b"\x01" + ID1 + BODY, fr.UNKNOWN_MAGIC),
    (7, b"\xff" + ID1 + BODY, fr.UNKNOWN_MAGIC),
    (8, b"\x00\x00\x00\x00\x63" + BODY, fr.UNKNOWN_SCHEMA_ID),
    (9, b"\x02" + ID1 + bytes(184) + CIPHERTEXT, fr.UNKNOWN_KEY),
    (10, b"\x02" + ID1 + WRAPPED + CIPHERTEXT[:-1], fr.DECRYPTION_FAILED),
    (11, b"\x00" + ID1 + BODY[:-1], fr.BAD_BODY),
    (12, b"\x00" + ID1 + BODY + b"\x00", fr.BAD_BODY),
    (13, b"\x02" + ID1 + WRAPPED[:100], fr.SHORT_FRAME),
    (14, b"\x02" + ID1 + WRAPPED, fr.DECRYPTION_FAILED),
]


@pytest.fixture(scope="module")
def vector_frames(spark):
    rows = [(None, v, "alerts", 0, off, None, 0) for off, v, _ in VECTORS]
    rows.append(rows[0])  # a copied row is the same message
    schema = ("key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int")
    messages = spark.createDataFrame(rows, schema)
    catalog = spark.createDataFrame(
        [("alerts-value", 1, 1, ALERT_V1), ("alerts-value", 3, 258, ALERT_V3)],
        "subject string, version int, schema_id int, schema_json string")
    keys = spark.createDataFrame([(WRAPPED, TEST_KEY), (WRAPPED, TEST_KEY)],
                                 "wrapped_key binary, data_key binary")
    return messages, catalog, keys


def test_ciphertext_decrypts_to_body(spark):
    row = spark.createDataFrame([(CIPHERTEXT, TEST_KEY)], "c binary, k binary").select(
        F.aes_decrypt("c", "k", F.lit("ECB"), F.lit("PKCS")).alias("p")).first()
    assert bytes(row["p"]) == BODY


def test_wire_vectors(vector_frames):
    messages, catalog, keys = vector_frames
    schemas = decode.resolve_subject(catalog, "alerts-value")
    decoded = decode.decode_topic(fr.unique_messages(messages), schemas, keys,
                                  keep=["offset", "schema_id"])
    got = {r["offset"]: r for r in decoded.collect()}
    assert len(got) == len(VECTORS)
    for off, _, err in VECTORS:
        assert got[off]["error"] == err, off
        if err is None:
            rec = {k: got[off][k] for k in RECORD}
            assert rec == RECORD
            assert got[off]["site"] is None


def test_decrypted_frames_equal_plain(vector_frames):
    messages, _, keys = vector_frames
    out = {r["offset"]: bytes(r["frame"])
           for r in fr.decrypted_frames(fr.unique_messages(messages), keys).collect()}
    plain = b"\x00" + ID1 + BODY
    assert out[0] == plain and out[1] == plain and out[2] == plain
    assert out[8] == b"\x00\x00\x00\x00\x63" + BODY
    assert set(out) == {0, 1, 2, 8, 11, 12}


def test_split_signed_big_endian_id(spark):
    df = spark.createDataFrame([(b"\x00\x00\x00\x01\x02",), (b"\x00\xff\xff\xff\xfe",),
                                (b"\x00\x80\x00\x00\x00",)], "value binary")
    ids = [r["schema_id"] for r in fr.split_frames(df).collect()]
    assert ids == [258, -2, -2147483648]


def test_decoding_accounts_for_every_message(spark, sf001):
    unique = plans.unique_alert_messages(spark, sf001).count()
    decoded = plans.decode_latest(spark, sf001).count()
    errors = plans.frame_errors(spark, sf001).count()
    assert decoded + errors == unique


def test_decrypted_frames_decode_like_originals(spark, sf001):
    """Re-decoding the plain frames gives the same records as decoding the originals."""
    plain = plans.frames_decrypted(spark, sf001).select(
        "partition", "offset", F.col("frame").alias("value"), F.lit("alerts").alias("topic"))
    schemas = decode.resolve_subject(plans.tables.schema_catalog(spark, sf001), "alerts-value")
    again = decode.decoded_only(decode.decode_topic(plain, schemas, None,
                                                    keep=["partition", "offset", "schema_id"]))
    first = plans.decode_latest(spark, sf001)
    assert again.exceptAll(first).count() == 0
    assert first.exceptAll(again).count() == 0


def test_errors_by_day_add_up(spark, odd):
    by_day = plans.frame_errors_by_day(spark, odd)
    total = by_day.agg(F.sum("messages")).first()[0]
    assert total == plans.frame_errors(spark, odd).count()
    per_kind = {r["error"]: r["n"] for r in by_day.groupBy("error").agg(
        F.sum("messages").alias("n")).collect()}
    expected = {r["error"]: r["count"] for r in
                plans.frame_errors(spark, odd).groupBy("error").count().collect()}
    assert per_kind == expected


def test_unique_messages(spark, odd):
    messages = plans.tables.alert_frames(spark, odd)
    cols = ["topic", "partition", "offset", "value", "key", "timestamp"]
    got = sorted(tuple(r) for r in fr.unique_messages(messages).select(*cols).collect())
    expected = sorted(set(tuple(r) for r in messages.select(*cols).collect()))
    assert got == expected


def test_repeated_values(spark, odd):
    unique = plans.unique_alert_messages(spark, odd)
    exact = (unique.where(F.length("value") > 0).groupBy("value").count()
             .where("count >= 2"))
    got = fr.repeated_values(unique)
    assert got.count() == exact.count()
    assert got.select("value", F.col("copies").alias("count")).exceptAll(exact).count() == 0


KEY_V1 = json.dumps({"type": "record", "name": "AlertKey",
                     "fields": [{"name": "device_id", "type": "string"}]})


def _key_frame(device):
    raw = device.encode()
    return b"\x00\x00\x00\x00\x0a" + bytes([len(raw) * 2]) + raw


def test_key_value_mismatch_and_lag_on_built_frames(spark, scratch):
    import datetime as dt
    import os

    from alertlake.sources.tables import table_path

    folder = os.path.join(scratch, "built-frames")
    event = 1526547295.987654
    broker = [event + 5, event + 30, event + 4000, event - 2]
    rows = [(_key_frame(k), b"\x00" + ID1 + BODY, "alerts", 0, off,
             dt.datetime.fromtimestamp(t, dt.timezone.utc).replace(tzinfo=None), 0)
            for off, (k, t) in enumerate(zip(["s1", "S1", "s1 ", "s2"], broker))]
    schema = ("key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(table_path(folder, "alert_frames"))
    spark.createDataFrame([("alerts-value", 1, 1, ALERT_V1), ("alerts-key", 1, 10, KEY_V1)],
                          "subject string, version int, schema_id int, schema_json string") \
        .write.parquet(table_path(folder, "schema_catalog"))
    spark.createDataFrame([(WRAPPED, TEST_KEY)], "wrapped_key binary, data_key binary") \
        .write.parquet(table_path(folder, "data_keys"))
    mismatch = sorted((r["offset"], r["key_device"], r["value_device"])
                      for r in plans.key_value_mismatch(spark, folder).collect())
    assert mismatch == [(1, "S1", "s1"), (2, "s1 ", "s1"), (3, "s2", "s1")]
    lag = plans.late_alert_lag(spark, folder).collect()
    assert len(lag) == 1
    r = lag[0]
    assert (r["device_id"], r["messages"], r["late_10s"], r["late_60s"], r["late_1h"],
            r["ahead"]) == ("s1", 4, 2, 1, 1, 1)
    assert abs(r["max_lag_seconds"] - 4000) < 1e-3


def test_schema_usage_equals_a_plain_loop(spark, odd):
    messages = {(r.partition, r.offset): r for r in plans.tables.alert_frames(spark, odd).collect()}
    failed = {tuple(r)[:2] for r in plans.frame_errors(spark, odd).collect()}
    expected = {}
    for at, r in messages.items():
        if r.value is not None and len(r.value) >= 5:
            group = expected.setdefault((r.value[0], int.from_bytes(r.value[1:5], "big", signed=True)), [0, 0, r.timestamp, r.timestamp])
            group[0] += 1
            group[1] += at in failed
            group[2:] = min(group[2], r.timestamp), max(group[3], r.timestamp)
    got = {(r.magic, r.schema_id): [r.messages, r.undecodable, r.first_seen, r.last_seen] for r in plans.writer_schema_usage(spark, odd).collect()}
    assert got == expected and len(got) > 4
