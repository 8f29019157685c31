"""Archive reports against DuckDB statements, at sf0.01 and on the odd-rows copy."""

import re

import pytest
from pyspark.sql import functions as F

from alertlake.operators import counts
from alertlake.plans import archive as plans
from tests.helpers import assert_same_rows, data_dir, duckdb_rows

CASES = [
    (plans.events_normalized, plans.EVENTS_NORMALIZED_SQL),
    (plans.labels_text, plans.LABELS_TEXT_SQL),
    (plans.labels_zoned, plans.LABELS_ZONED_SQL),
    (plans.labels_epoch, plans.LABELS_EPOCH_SQL),
    (plans.protocol_ticks, plans.PROTOCOL_TICKS_SQL),
    (plans.alert_time_forms, plans.ALERT_TIME_FORMS_SQL),
    (plans.sensor_labels, plans.SENSOR_LABELS_SQL),
    (plans.sensor_group_labels, plans.SENSOR_GROUP_LABELS_SQL),
    (plans.unregistered_sensors, plans.UNREGISTERED_SENSORS_SQL),
    (plans.protocol_rate, plans.PROTOCOL_RATE_SQL),
    (plans.protocol_rate_calendar, plans.PROTOCOL_RATE_CALENDAR_SQL),
    (plans.signature_totals, plans.SIGNATURE_TOTALS_SQL),
    (plans.message_totals, plans.MESSAGE_TOTALS_SQL),
    (plans.protocol_totals, plans.PROTOCOL_TOTALS_SQL),
    (plans.count_documents, plans.COUNT_DOCUMENTS_SQL),
    (plans.rule_identity_totals, plans.RULE_IDENTITY_TOTALS_SQL),
    (plans.top_protocols_per_second, plans.TOP_PROTOCOLS_PER_SECOND_SQL),
    (plans.sensor_protocol_rate, plans.SENSOR_PROTOCOL_RATE_SQL),
    (plans.alert_calendar_rollup, plans.ALERT_CALENDAR_ROLLUP_SQL),
    (plans.busiest_seconds, plans.BUSIEST_SECONDS_SQL),
    (plans.archive_by_day, plans.ARCHIVE_BY_DAY_SQL),
    (plans.multi_sensor_sources, plans.MULTI_SENSOR_SOURCES_SQL),
    (plans.alert_incidents, plans.ALERT_INCIDENTS_SQL),
    (plans.annual_alert_report, plans.ANNUAL_ALERT_REPORT_SQL),
    (plans.archive_compaction, plans.ARCHIVE_COMPACTION_SQL),
    (plans.labels_local_time, plans.LABELS_LOCAL_TIME_SQL),
    (plans.sensor_daily_totals, plans.SENSOR_DAILY_TOTALS_SQL),
    (plans.sensor_group_protocol_totals, plans.SENSOR_GROUP_PROTOCOL_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale, request):
    folder = request.getfixturevalue("sf001" if scale == "sf0.01" else "odd")
    assert_same_rows(job(spark, folder), folder, sql)


_EXACT_SOURCES = f"""
SELECT device_id, {plans.instant('second - (second % 3600 + 3600) % 3600')} AS hour,
       count(DISTINCT src_ip) AS sources
FROM {plans._TIMED} WHERE second IS NOT NULL GROUP BY 1, 2
"""


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_distinct_sources_within_five_percent(spark, scale):
    folder = data_dir(scale)
    _, exact = duckdb_rows(folder, _EXACT_SOURCES)
    exact = {(d, h): n for d, h, n in exact}
    got = {(r["device_id"], r["hour"]): r["sources"]
           for r in plans.distinct_sources_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_an_empty_source_is_a_source(spark):
    """Made-up alerts whose only source is empty text, or missing."""
    rows = [("5", "a", ""), ("5", "b", None), ("5", "c", ""), ("6", "c", "10.0.0.1"), ("6", "c", None)]
    got = counts.distinct_sources_per_hour(spark.createDataFrame(rows, "timestamp string, device_id string, src_ip string"))
    assert {r.device_id: r.sources for r in got.collect()} == {"a": 1.0, "b": 0.0, "c": 2.0}


_PER_SECOND = f"""
SELECT protocol, count(*) AS c FROM {plans._TIMED} WHERE second IS NOT NULL
GROUP BY protocol, second
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rate_quantiles_within_rank_tolerance(spark, scale, request):
    folder = request.getfixturevalue("sf001" if scale == "sf0.01" else "odd")
    _, rows = duckdb_rows(folder, _PER_SECOND)
    per_protocol = {}
    for p, c in rows:
        per_protocol.setdefault(p, []).append(c)
    got = {r["protocol"]: r for r in plans.alert_rate_quantiles(spark, folder).collect()}
    assert set(got) == set(per_protocol)
    for p, values in per_protocol.items():
        values.sort()
        n = len(values)
        r = got[p]
        assert r["seconds"] == n and r["max_count"] == values[-1]
        for q, col in ((0.5, "p50"), (0.99, "p99")):
            ranks = [i for i, v in enumerate(values) if v == r[col]]
            assert ranks, (p, col)
            target = q * n
            assert min(abs(i - target) for i in ranks) <= 0.01 * n + 1, (p, col)


@pytest.fixture(scope="module")
def other_session(spark):
    """A session in another zone with ANSI mode off; results must not change."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_independent_of_zone_and_ansi(other_session, odd, job, sql):
    assert_same_rows(job(other_session, odd), odd, sql)


def test_incidents_move_each_series_once(spark, capsys):
    rows = [("0", "s", 1, 2, "a"), ("0", "s", 1, 2, "a"), ("300", "s", 1, 2, "b"), ("600.9", "s", 1, 2, None), ("901", "s", 1, 2, "a"),
            ("5", None, None, 2, "a"), ("6", None, None, 2, "a"), ("6", None, 1, 2, "a"), ("x", "s", 1, 2, "c")]
    alerts = spark.createDataFrame(rows, "timestamp string, device_id string, sig_gen long, sig_id long, src_ip string")
    found = counts.alert_incidents(alerts)
    got = found.select("device_id", "sig_gen", F.unix_seconds("started_at"), F.unix_seconds("ended_at"), "alerts", "sources").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([("s", 1, 0, 600, 4, 2), ("s", 1, 901, 901, 1, 1), (None, None, 5, 6, 2, 1), (None, 1, 6, 6, 1, 1)], key=repr)
    counts.alert_incidents(alerts).explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(_series", capsys.readouterr().out)
    assert sorted(re.sub(r"#\d+L?", "", m) for m in moved) == ["_series, _second, _start", "_series, _second, src_ip, _n"]
