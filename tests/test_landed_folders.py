"""Topics landed as folders of part files, streamed one file at a time."""

import os
import random
import shutil

import pytest
from alertlake.operators import decode
from alertlake.plans import frames
from alertlake.plans import streams as plans
from alertlake.sources import tables, topics
from alertlake.streaming import jobs


@pytest.fixture(scope="module")
def landed(spark, scratch, odd):
    """The odd tables, with the alert topic as one file per topic partition."""
    folder = f"{scratch}/landed"
    os.makedirs(folder)
    for name in os.listdir(odd):
        if not name.startswith("alert_frames"):
            shutil.copyfile(f"{odd}/{name}", f"{folder}/{name}")
    messages = tables.alert_frames(spark, odd)
    messages.repartitionByRange(6, "partition").write.parquet(f"{folder}/alert_frames.parquet")
    return folder


@pytest.fixture
def one_file_at_a_time(monkeypatch):
    whole = topics.landed_stream
    monkeypatch.setattr(topics, "landed_stream", lambda s, f, n, m=None: whole(s, f, n, 1))


def same(a, b):
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_no_message_is_lost_between_batches(spark, odd, landed, one_file_at_a_time):
    same(plans.alert_event_ingest(spark, landed), plans.alert_event_ingest(spark, odd))
    same(plans.protocol_rate_stream(spark, landed), plans.protocol_rate_stream(spark, odd))
    counts = plans.alert_fan_out(spark, landed)
    same(counts, plans.alert_fan_out(spark, odd))


def test_copies_in_other_files_go_without_moving_values(spark, odd, landed):
    same(frames.frames_split(spark, landed), frames.frames_split(spark, odd))
    plan = frames.frames_split(spark, landed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("value#") and "LeftAnti" in plan and "Union" not in plan


def test_watermark_on_decoded_topic(spark, landed, scratch):
    alerts = decode.decoded_only(plans._decoded_alerts(spark, landed, ["partition", "offset"]))
    jobs.start_protocol_updates(alerts, f"{scratch}/wm/out", f"{scratch}/wm/ck", watermark="10 seconds").awaitTermination()
    assert spark.read.parquet(f"{scratch}/wm/out").count() > 0


def test_tail_start_is_utc_in_any_session_zone(spark, odd):
    messages = tables.alert_frames(spark, odd)
    marks = topics.partition_marks(messages, "2024-11-03 00:00:00").collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert sorted(topics.partition_marks(messages, "2024-11-03 00:00:00").collect()) == sorted(marks)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_one_failing_output_stops_the_others(spark, odd, scratch):
    def fail(batch, batch_id):
        raise ValueError("made up for this test")

    rows = topics.landed_stream(spark, odd, "alert_archive")
    good = jobs.start_parquet_append(rows, f"{scratch}/f/a", f"{scratch}/f/ca", {"processingTime": "1 second"})
    bad = jobs._start(rows, f"{scratch}/f/cb", {"processingTime": "1 second"}, foreach=fail)
    with pytest.raises(Exception, match="made up for this test"):
        jobs.await_all([good, bad])
    assert not good.isActive and not bad.isActive
