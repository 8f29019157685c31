"""The streaming command line, run once over a landed topic."""

import os

import pytest

from alertlake.streaming import cli


def test_parser_knows_every_job():
    args = cli.build_parser().parse_args(
        ["protocol-rate", "--tables", "t", "--out", "o", "--checkpoint", "c", "--trigger", "once"])
    assert args.job == "protocol-rate" and args.trigger == "once"


def test_labels_epoch_once(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out, ckpt = f"{scratch}/cli-labels", f"{scratch}/cli-ckpt"
    cli.main(["labels-epoch", "--tables", folder, "--out", out, "--checkpoint", ckpt,
              "--trigger", "once"])
    labels = spark.read.parquet(out)
    quarantine = spark.read.parquet(f"{out}_quarantine")
    messages = spark.read.parquet(f"{folder}/alert_frames.parquet") \
        .select("topic", "partition", "offset").distinct().count()
    assert labels.count() + quarantine.count() == messages
    assert labels.columns[:3] == ["partition", "offset", "ts_snort"]


@pytest.mark.parametrize("job,outputs", [
    ("documents", ["events", "labels"]), ("tail-labels", [""]), ("calendar-feed", [""]), ("latest-status", [""]),
    ("protocol-rate", [""]), ("running-totals", ["signature", "message", "protocol"]),
    ("fan-out", ["labels", "signature_totals", "message_totals", "protocol_totals"])])
def test_every_job_fills_its_outputs(spark, odd, scratch, job, outputs):
    out = f"{scratch}/cli-{job}"
    cli.main([job, "--tables", odd, "--out", out, "--checkpoint", f"{out}-ckpt", "--trigger", "once",
              *(["--since", "2024-11-03"] if job == "tail-labels" else [])])
    for name in outputs:
        assert spark.read.parquet(f"{out}/{name}").count() > 0
