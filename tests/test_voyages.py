"""Delay causes, tracks, port queues and training snapshots against plain Python over small made-up tables."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from voyagelake.operators.as_of import join_as_of
from voyagelake.plans import port_queue, snapshots, voyages

T0 = dt.datetime(2026, 3, 1)
HOUR = dt.timedelta(hours=1)
VOYAGES = "voyage_id string, vessel_mmsi string, origin_port string, destination_port string, estimated_arrival timestamp_ntz, actual_arrival timestamp_ntz, delay_hours bigint"


def _voyages(n, seed, vessels="ab"):
    draw, rows = random.Random(seed), []
    for i in range(n):
        due = T0 + HOUR * draw.randrange(24 * 20)
        arrived = None if draw.random() < 0.1 else due + dt.timedelta(minutes=30) * draw.randrange(-20, 120)
        late = None if arrived is None else (arrived.date() - due.date()).days * 24 + arrived.hour - due.hour
        port = draw.choice(["P", "P", "P", "Q", "R", None])
        rows.append((f"V{i:03}", draw.choice([*vessels, None]), draw.choice("XY"), port, due if draw.random() < 0.95 else None, arrived, late))
    return rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_as_of_join_in_both_directions(spark):
    draw = random.Random(1)
    times = [None, *[T0 + HOUR * 6 * k for k in range(30)]]
    left = [(i, draw.choice(["a", "a", "b", None]), draw.choice(times)) for i in range(200)]
    right = [(draw.choice(["a", "b", "c", None]), draw.choice(times), draw.choice([None, 1, 2, 3])) for _ in range(60)]
    lefts = spark.createDataFrame(left, "id int, key string, at timestamp_ntz")
    rights = spark.createDataFrame(right, "key string, dated timestamp_ntz, value int")
    for following in (False, True):
        want = []
        for i, key, at in left:
            usable = [(d, -1 if v is None else v) for k, d, v in right if None not in (k, at, d) and k == key and (d >= at if following else d <= at)]
            best = (min if following else max)(usable, default=(None, None))
            want.append((i, key, at, best[0], None if best[1] == -1 else best[1]))
        got = join_as_of(lefts, rights, "key", "at", "dated", ["value"], ["dated", "value"], following)
        assert _rows(got) == sorted(want, key=repr)


def test_delay_causes(spark):
    rows = _voyages(200, 2)
    draw = random.Random(3)
    notices = [
        (draw.choice([None, "N1", "N2", "N3"]), draw.choice(["P", "P", "R", None]), T0 + HOUR * 12 * draw.randrange(-4, 40),
         draw.choice([None, "strike", "weather"]), f"reason {i}", i) for i in range(80)
    ]
    want = []
    for v, vessel, _, port, _, arrived, late in rows:
        if late is None or late <= 0:
            continue
        fit = [n for n in notices if n[3] and n[1] is not None and n[1] == port and n[2] <= arrived]
        n = max(fit, key=lambda n: (n[2], n[0] or "", n[5]), default=(None,) * 6)
        want.append((v, vessel, port, late, n[0], n[2], n[3], n[4]))
    names = "doc_id string, port_code string, issued_at timestamp_ntz, delay_category string, extracted_delay_reason string, landed int"
    # A voyage without an estimate has no delay.
    frame = spark.createDataFrame(rows, VOYAGES)
    assert _rows(voyages.delay_causes(frame, spark.createDataFrame(notices, names))) == sorted(want, key=repr)
    assert voyages.delay_causes(frame, spark.createDataFrame([], names)).where("doc_id is null").count() == len(want)


def _nm(a, b):
    p, q = map(math.radians, a), map(math.radians, b)
    (lat1, lon1), (lat2, lon2) = p, q
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return math.degrees(2 * math.asin(min(1, math.sqrt(h)))) * 60


def test_voyage_tracks(spark):
    rows = [r for r in _voyages(40, 4)]
    draw = random.Random(5)
    reports = []
    for _ in range(600):
        lat, lon = draw.choice([91.0, None, draw.uniform(-60, 60)]), draw.choice([181.0, draw.uniform(-180, 180), draw.uniform(-180, 180)])
        reports.append((draw.choice(["a", "a", "b", "c", None]), "n", lat, lon, draw.choice([None, T0 + HOUR * draw.randrange(24 * 24)]),
                        draw.choice([None, 102.3, 10.0, 12.5]), draw.choice([None, " At Anchor ", "moored"])))
    reports += reports[:50]
    want = {r[0]: [] for r in rows if r[5]}
    for r in set(reports):
        later = [(v[5], v[0]) for v in rows if v[5] and None not in (r[0], r[4]) and v[1] == r[0] and v[5] >= r[4]]
        if later:
            want[min(later)[1]].append(r)
    names = "vessel_mmsi string, vessel_name string, latitude double, longitude double, position_ts timestamp_ntz, speed_knots double, nav_status string"
    got = {r.voyage_id: r for r in voyages.voyage_tracks(spark.createDataFrame(reports, names), spark.createDataFrame(rows, VOYAGES)).collect()}
    assert got.keys() == want.keys()
    for v, own in want.items():
        speeds = [r[5] for r in own if r[5] not in (None, 102.3)]
        points = [p[1:] for p in sorted((r[4], r[2], r[3]) for r in own if r[2] is not None and r[2] <= 90 and r[3] <= 180)]
        assert (got[v].position_reports, got[v].anchored_reports) == (len(own), sum(r[6] == " At Anchor " for r in own))
        assert got[v].avg_speed_knots is None if not speeds else math.isclose(got[v].avg_speed_knots, sum(speeds) / len(speeds))
        assert math.isclose(got[v].distance_nm, sum(map(_nm, points, points[1:])), abs_tol=1e-6)


def test_port_queue_history(spark):
    day = dt.datetime(2026, 3, 2)
    at = lambda h, m=0: day + dt.timedelta(hours=h, minutes=m)
    voyage = lambda v, port, due, arrived: (v, "a", "X", port, due, arrived, 1)
    handover = [voyage("A", "P", at(8), at(10)), voyage("B", "P", at(10), at(11, 30))]
    past_midnight = [voyage("C", "Q", at(23), at(49)), voyage("D", "Q", at(20), at(24)), voyage("E", "Q", at(5), at(5)), voyage("F", "Q", at(6), None)]
    got = _rows(port_queue.queue_history(spark.createDataFrame(handover + past_midnight, VOYAGES)))
    days = [day.date() + dt.timedelta(days=n) for n in range(3)]
    assert got == sorted([("P", days[0], 2, 1, 3.5), ("Q", days[0], 2, 2, 5.0), ("Q", days[1], 1, 1, 24.0), ("Q", days[2], 1, 1, 1.0)], key=repr)

    rows = _voyages(150, 6)
    want = {}
    for port in "PQR":
        waits = [(r[4], r[5]) for r in rows if r[3] == port and r[4] and r[5] and r[5] > r[4]]
        for n in range(40):
            start, end = T0 + HOUR * 24 * (n - 5), T0 + HOUR * 24 * (n - 4)
            cut = [(max(a, start), min(b, end)) for a, b in waits if a < end and b > start]
            if cut:
                peak = max(sum(a <= m < b for a, b in cut) for m, _ in cut)
                want[port, start.date()] = (len(cut), peak, sum((b - a) / HOUR for a, b in cut))
    found = port_queue.queue_history(spark.createDataFrame(rows, VOYAGES)).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == want


def _snapshot_rows(spark, rows, weather, notices, weeks):
    frames = (
        spark.createDataFrame(rows, VOYAGES),
        spark.createDataFrame(weather, "voyage_id string, observed_at timestamp_ntz, wind_speed_knots double, wave_height_m double"),
        spark.createDataFrame(notices, "port_code string, issued_at timestamp_ntz"),
    )
    return {(r.snapshot_at, r.voyage_id): tuple(r[2:]) for r in snapshots.training_snapshots(*frames, weeks).collect()}


def test_training_snapshots_know_only_the_past(spark):
    draw = random.Random(7)
    rows = _voyages(120, 8)
    some_time = lambda: draw.choice([None, *[T0 + HOUR * 8 * k for k in range(80)]])
    weather = [(f"V{draw.randrange(130):03}", some_time(), draw.choice([None, 10.0, 20.0]), draw.choice([None, 2.0, 4.0])) for _ in range(900)]
    notices = [(draw.choice(["P", "Q", None]), some_time()) for _ in range(60)]
    weeks = snapshots.weekly(dt.date(2026, 3, 2), dt.date(2026, 3, 16))
    assert len(weeks) == 3
    want = {}
    for s in weeks:
        for v, _, origin, port, due, arrived, late in rows:
            if not due or not arrived or due < s or arrived < s:
                continue
            past = [r[6] for r in rows if r[5] and r[5] < s and (r[2], r[3]) == (origin, port) and port and r[4]]
            seen = [w for w in weather if w[0] == v and w[1] and w[1] < s]
            winds, waves = [w[2] for w in seen if w[2]], [w[3] for w in seen if w[3]]
            risk = min(1, (sum(winds) / len(winds) if winds else 0) / 50 * 0.5 + max(waves, default=0) / 10 * 0.5)
            queue = sum(n[0] == port and n[1] is not None and n[1] < s for n in notices) if port else 0
            want[s, v] = ((due.date() - s.date()).days, sum(past) / len(past) if past else 0, risk, queue, int(late > 0))
    # A voyage without an estimate has no delay.
    rows = [r if r[4] else (*r[:6], None) for r in rows]
    got = _snapshot_rows(spark, rows, weather, notices, weeks)
    assert got.keys() == want.keys()
    assert all(abs(a - b) < 1e-9 for k in want for a, b in zip(got[k], want[k]))

    # Whatever happens from the last snapshot on changes no row.
    late = weeks[-1]
    more = _snapshot_rows(
        spark, [*rows, ("W1", "a", "X", "P", late, late + HOUR * 90, 90)], [*weather, *[(r[0], late, 99.0, 9.0) for r in rows]],
        [*notices, ("P", late), ("Q", late + HOUR)], weeks,
    )
    assert {k: v for k, v in more.items() if k[1] != "W1"} == got
