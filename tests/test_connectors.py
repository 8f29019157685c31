"""What the connectors are asked for, noted by stand-ins (no connector is installed here)."""

from alertlake.sinks import connectors


class Recorder:
    """Stands for rows, a session, a reader or a writer: notes each call and returns itself."""

    columns = ["key", "value", "extra"]

    def __init__(self):
        self.calls = []
        self.read = self.write = self

    def __getattr__(self, name):
        def call(*args, **kwargs):
            self.calls.append((name, *args, *sorted(kwargs.items())))
            return self
        return call


def test_keyed_rows_are_upserted_and_only_named_columns():
    rows = Recorder()
    connectors.write_keyed_table(rows, "k", "t", ["key", "value"])
    assert rows.calls[0] == ("select", "key", "value")
    assert ("options", ("keyspace", "k"), ("table", "t")) in rows.calls and rows.calls[-2:] == [("mode", "append"), ("save",)]


def test_documents_replace_those_of_the_same_message(spark):
    rows = Recorder()
    connectors.collection_writer("mongodb://store", "alerts", "events")(rows)
    options = dict(c[1:] for c in rows.calls if c[0] == "option")
    assert options["operationType"] == "replace" and options["upsertDocument"] == "true" and options["collection"] == "events"
    assert [c[1] for c in rows.calls if c[0] == "withColumn"] == ["_id"] and ("mode", "append") in rows.calls


def test_keyed_table_is_read_whole():
    session = Recorder()
    connectors.read_keyed_table(session, "k", "t")
    assert [c[0] for c in session.calls] == ["format", "options", "load"]
