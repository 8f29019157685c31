"""Attack patterns, rate shifts, address lookups and key history against plain versions on made-up rows."""

import datetime as dt
import ipaddress
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from alertlake.operators import history, neighbours, patterns, shifts
from alertlake.plans import frames
from alertlake.plans import patterns as plans
from alertlake.sinks import lookup
from tests.helpers import assert_same_rows, data_dir, spark_rows

UTC = dt.timezone.utc


def instant(second):
    return dt.datetime.fromtimestamp(second, UTC).replace(tzinfo=None)


def rows_of(df):
    return sorted(spark_rows(df)[1], key=repr)


@pytest.mark.parametrize("job,sql", [(plans.beaconing_pairs, plans.BEACONING_PAIRS_SQL), (plans.table_key_history, plans.TABLE_KEY_HISTORY_SQL),
                                     (plans.address_alerts, plans.ADDRESS_ALERTS_SQL)], ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_matches_sql(spark, job, sql, scale):
    assert_same_rows(job(spark, data_dir(scale)), data_dir(scale), sql)


def test_beacons_among_noise(spark):
    rng = random.Random(1)
    series = {"exact": [60 * i for i in range(9)], "jitter": [300 * i + rng.randint(-10, 10) for i in range(40)],
              "wild": sorted(rng.sample(range(10_000), 50)), "few": [0, 60, 120, 180], "days": [86_400 * i for i in range(6)],
              "edge": [0, 100, 200, 300, 400, 511], "mixed": [0, 10, 20, 30, 40, 50, 60, 70, 500]}
    rows = [(str(t) + ".5", a, "x") for a, ts in series.items() for t in ts for _ in range(2)] + [("n/a", "exact", "x"), ("5", None, "x"), ("5", "exact", None)]
    got = {r.src_ip: r for r in patterns.beaconing_pairs(spark.createDataFrame(rows, "timestamp string, src_ip string, dest_ip string")).collect()}
    assert set(got) == {"exact", "jitter", "days", "edge", "mixed"}
    assert (got["exact"].period_seconds, got["exact"].times, got["exact"].regular_share) == (60, 9, 1.0)
    assert got["days"].period_seconds == 86_400 and got["edge"].regular_share == 0.8 and got["mixed"].regular_share == 7 / 8


def plain_sequences(events, stages, span):
    """The earliest end, then the latest start, over all choices of alerts."""
    found, after = [], -math.inf
    while True:
        options = [c for c in itertools.product(*[[t for t, m in events if m.lower().startswith(s.lower()) and t > after] for s in stages])
                   if all(a < b for a, b in zip(c, c[1:])) and c[-1] - c[0] <= span]
        if not options:
            return found
        best = min(options, key=lambda c: (c[-1], -c[0]))
        found.append((best[0], best[-1]))
        after = best[-1]


def test_sequences_equal_all_choices(spark):
    rng = random.Random(2)
    stages, expected, rows = ("AB", "a", "C"), [], []
    for source in map(str, range(60)):
        events = [(rng.randint(0, 60), rng.choice(["ab x", "AC", "c", "Cab", "b", "É"])) for _ in range(rng.randint(0, 18))]
        rows += [(str(t), source, m) for t, m in events] * 2
        expected += [(source, instant(a), instant(b)) for a, b in plain_sequences(events, stages, 20)]
    rows += [(None, "1", "ab"), ("3", None, "ab"), ("3", "1", None)]
    assert len(expected) > 10
    got = patterns.attack_sequences(spark.createDataFrame(rows, "timestamp string, src_ip string, alert_msg string"), stages, 20)
    assert rows_of(got) == sorted(expected, key=repr)


def plain_networks(addresses, share):
    known = [ipaddress.ip_address(a) for a in addresses]
    busy, out = [], []
    for level in range(4):
        nets = defaultdict(lambda: [0, 0])
        for ip in known:
            net = ipaddress.ip_network((ip, patterns.PREFIXES[ip.version][level]), strict=False)
            nets[net][0] += 1
            nets[net][1] += not any(ip in b for b in busy)
        new = [n for n, (_, own) in nets.items() if own >= share * len(known)]
        out += [(str(n), *nets[n]) for n in new]
        busy += new
    return sorted(out)


def test_networks_equal_a_plain_count(spark):
    rng = random.Random(3)
    good = [f"10.{rng.choice([1, 1, 2])}.{rng.randint(0, 3)}.{int(rng.paretovariate(0.5)) % 250}" for _ in range(500)]
    good += ["2001:db8::1", "2001:DB8:0::1", "2001:db8:0:0:1::1", "2001:db8:1::5"] * 8 + ["::ffff:1.2.3.4"] * 3
    table = spark.createDataFrame([(f" {a} ",) for a in good] + [(x,) for x in (None, "", "10.01.1.1", "1.2.3", "fe80::1%eth0", "host")], "src_ip string")
    for share in 0.01, 0.05, 0.3:
        assert rows_of(patterns.busy_networks(table, share)) == plain_networks(good, share)


def test_rule_sets_equal_all_subsets(spark):
    rng = random.Random(4)
    rows = [(str(rng.randint(0, 3) * 3600 + rng.randint(0, 3599)), f"s{rng.randint(0, 8)}", rng.choice([1, 10]), rng.choice([2, 3, 11, 100])) for _ in range(150)]
    baskets = defaultdict(set)
    for t, s, *rule in rows:
        baskets[s, int(t) // 3600].add(tuple(rule))
    counted = Counter(c for b in baskets.values() for k in range(2, len(b) + 1) for c in itertools.combinations(sorted(b), k))
    expected = [(",".join(f"{g}:{i}" for g, i in c), len(c), n, round(n / len(baskets), 6)) for c, n in counted.items() if n >= 0.1 * len(baskets)]
    table = spark.createDataFrame(rows + [("7", None, 1, 2), ("7", "s1", None, 2), ("x", "s1", 1, 2)], "timestamp string, src_ip string, sig_gen long, sig_id long")
    assert len(expected) > 5 and rows_of(patterns.rules_fired_together(patterns.source_hours(table), 0.1)) == sorted(expected, key=repr)
    assert patterns.rules_fired_together(patterns.source_hours(table.limit(0))).count() == 0


def plain_split(counts, shortest):
    n, best = len(counts), None
    price = 3 * math.log(n) * np.var(counts)
    cost = lambda starts: sum(float(((p := np.array(counts[a:b], float)) - p.mean()) @ (p - p.mean())) for a, b in zip(starts, [*starts[1:], n]))
    for runs in range(1, max(1, n // shortest) + 1):
        for inner in itertools.combinations(range(shortest, n), runs - 1):
            starts = [0, *inner]
            if runs == 1 or min(np.diff([*starts, n])) >= shortest:
                c = cost(starts) + price * (runs - 1)
                if best is None or c < best[0] - 1e-7:
                    best = c, starts
    return best[1]


def test_splits_equal_all_splits():
    rng = np.random.default_rng(5)
    for k in range(60):
        levels = np.repeat(rng.integers(0, 12, 5), 4) if k % 2 else np.tile([0, 5], 9)
        counts = (levels + rng.integers(0, 2, len(levels)) * (k % 3 > 0)).astype(float)
        assert shifts.best_split(counts, 4) == plain_split(counts, 4)
    assert shifts.best_split(np.array([0.0] * 4 + [9.0] * 3), 4) == [0]


def test_shifts_hold_every_alert(spark, sf001):
    got = plans.sensor_rate_shifts(spark, sf001)
    assert got.agg(F.sum("alerts")).first()[0] == frames.decode_latest(spark, sf001).count()
    hours = sorted(r[0] for r in frames.tables.alert_frames(spark, sf001).select(F.date_trunc("hour", "timestamp")).distinct().collect())
    for _, runs in itertools.groupby(sorted(got.collect(), key=lambda r: (r.device_id or "", r.starts_at)), key=lambda r: r.device_id):
        runs = list(runs)
        assert runs[0].starts_at == hours[0] and runs[-1].ends_at == hours[-1]
        assert all(hours.index(a.ends_at) + 1 == hours.index(b.starts_at) for a, b in zip(runs, runs[1:]))


def test_late_changes_correct_the_history(spark, odd):
    table, changes = frames.tables.keyed_rows(spark, odd), frames.tables.keyed_changes(spark, odd)
    is_late = F.pmod(F.xxhash64("key", "written_at"), F.lit(3)) == 0
    soon, late = changes.where(~is_late), changes.where(is_late)
    first = history.key_history(table, soon)
    whole = history.key_history(table, changes)
    assert rows_of(first) != rows_of(whole)
    assert rows_of(history.corrected_history(first, table, soon, late)) == rows_of(whole)
    now = history.values_at(whole, dt.datetime(2100, 1, 1))
    from alertlake.plans import keyed
    assert rows_of(now) == rows_of(keyed.table_merge_changes(spark, odd))
    assert rows_of(history.values_at(whole, dt.datetime(1990, 1, 1))) == rows_of(table)


def test_neighbours_across_slices(spark):
    rng = random.Random(6)
    times = {k: sorted(rng.sample(range(-500, 500), 40)) for k in "abc"}
    rows = spark.createDataFrame([(k, t) for k, ts in times.items() for t in ts], "k string, t long")
    for after in False, True:
        got = neighbours.with_neighbour(rows, ["k"], "t", ["t"], "other", after, length=30).select("k", "t", "other.t").collect()
        pairs = [(k, t, o) for k, ts in times.items() for t, o in (zip(ts, [*ts[1:], None]) if after else zip(ts, [None, *ts]))]
        assert sorted(map(tuple, got), key=repr) == sorted(pairs, key=repr)


def test_lookup_reads_one_folder(spark, sf001, scratch, capsys):
    alerts, path = frames.tables.alert_archive(spark, sf001), f"{scratch}/by-address"
    lookup.write_by_address(alerts, path)
    address, start, end = lookup.busiest_source(alerts), dt.datetime(2024, 10, 30, tzinfo=UTC), dt.datetime(2024, 11, 5, 0, 0, 0, 1, tzinfo=UTC)
    got = lookup.alerts_of(spark, path, address, start, end)
    second = F.expr("try_cast(trim(timestamp) AS double)")
    expected = alerts.where((F.col("src_ip") == address) | (F.col("dest_ip") == address)).where((second >= start.timestamp()) & (second < end.timestamp() + 1))
    assert rows_of(got) == rows_of(expected.where(F.floor(second) < end.timestamp())) != []
    got.explain("formatted")
    text = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(bucket" in text and "EqualTo(address," in text and "GreaterThanOrEqual(second," in text


def test_only_alerts_move_into_the_layout(spark, capsys):
    alerts = spark.createDataFrame([("5", "a", "b"), ("5", "a", "b"), ("x", "a", "a"), (None, None, "b"), ("7.5", "", None), ("8", None, None)],
                                   "timestamp string, src_ip string, dest_ip string")
    laid_out = lookup.by_address(alerts)
    assert rows_of(laid_out.select("address", "second", "alert.*")) == sorted([
        ("a", 5, "5", "a", "b"), ("a", 5, "5", "a", "b"), ("b", 5, "5", "a", "b"), ("b", 5, "5", "a", "b"), ("a", None, "x", "a", "a"),
        ("b", None, None, None, "b"), ("", 7, "7.5", "", None)], key=repr)
    laid_out.explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert [re.sub(r"#\d+L?", "", m) for m in moved] == ["timestamp, src_ip, dest_ip, _second, _of_source"]


def test_short_series_are_left_out_and_rows_dealt_out_once(spark, capsys):
    times = {"long": [-40, 0, 10, 500], "enough": [5, 6, 7], "short": [0, 900], "one": [3]}
    rows = spark.createDataFrame([(k, t) for k, ts in times.items() for t in ts] + [("short", None)], "k string, t long")
    found = neighbours.with_neighbour(rows, ["k"], "t", ["t"], "other", length=30, least=3)
    assert sorted((r.k, r.t, r.other and r.other.t) for r in found.collect()) == [
        ("enough", 5, None), ("enough", 6, 5), ("enough", 7, 6), ("long", -40, None), ("long", 0, -40), ("long", 10, 0), ("long", 500, 10)]
    found.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("ReusedExchange") == 1
