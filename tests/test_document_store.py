"""Alerts as documents: JSON texts in folders, or rows for a store's writer."""

import json

from pyspark.sql import functions as F

from alertlake.operators import alerts as ops
from alertlake.plans import frames, streams
from alertlake.sinks import connectors
from alertlake.streaming import jobs


def test_two_documents_per_alert(spark, odd):
    held = {(r.collection, r.partition, r.offset): r.document for r in streams.alert_document_store(spark, odd).collect()}
    decoded = frames.decode_latest(spark, odd)
    events = ops.normalize_events(decoded, keep=["partition", "offset"]).withColumn("timestamp", F.unix_millis("timestamp")).collect()
    labels = ops.flow_labels_text(decoded, keep=["partition", "offset"]).collect()
    assert len(held) == 2 * len(events) > 0
    for name, rows in (("events", events), ("labels", labels)):
        for row in rows:
            fields = {k: v for k, v in row.asDict().items() if k not in ("partition", "offset")}
            text = held[name, row.partition, row.offset]
            assert json.loads(text) == fields and list(json.loads(text)) == list(fields)
            assert text == json.dumps(fields, ensure_ascii=False, separators=(",", ":"))


def test_a_store_gets_rows(spark, odd, scratch):
    given = {"events": [], "labels": []}
    writers = {name: lambda rows, name=name: given[name].extend(rows.collect()) for name in given}
    decoded = streams._decoded_alerts(spark, odd, ["partition", "offset"])
    for _ in range(2):  # the second start finds nothing new
        jobs.start_document_store(decoded, writers, f"{scratch}/store-q", f"{scratch}/store-c").awaitTermination()
    count = frames.decode_latest(spark, odd).count()
    assert len(given["events"]) == len(given["labels"]) == count
    assert "alert_msg" in given["events"][0] and "label" in given["labels"][0]


def test_collection_writer_replaces_by_message(spark):
    class Writer:
        """Records what is asked of a DataFrame and its writer."""

        def __init__(self):
            self.asked, self.write = {}, self

        def withColumn(self, name, _):
            self.asked["column"] = name
            return self

        def format(self, name):
            self.asked["format"] = name
            return self

        def option(self, name, value):
            self.asked[name] = value
            return self

        def mode(self, name):
            self.asked["mode"] = name
            return self

        def save(self):
            self.asked["saved"] = True

    rows = Writer()
    connectors.collection_writer("mongodb://store", "alerts", "events")(rows)
    assert rows.asked == {"column": "_id", "format": "mongodb", "connection.uri": "mongodb://store", "database": "alerts",
                          "collection": "events", "operationType": "replace", "upsertDocument": "true", "mode": "append", "saved": True}
