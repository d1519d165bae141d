"""Delay chains, port disruptions, schedule versions and delay warnings against plain Python over made-up rows."""

import datetime as dt
import random

from tests.conftest import lines_df
from voyagelake.plans.delay_chains import delay_chains
from voyagelake.plans.disruptions import port_disruptions
from voyagelake.plans.schedule_history import schedule_history
from voyagelake.sources.lake import Lake
from voyagelake.streaming import pipeline, warnings

T0 = dt.datetime(2026, 3, 1)
HOUR = dt.timedelta(hours=1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_delay_chains(spark):
    names = "voyage_id string, vessel_mmsi string, delay_hours bigint, actual_arrival timestamp_ntz"
    example = [(f"V{i}", "a", late, T0 + HOUR * 10 * i) for i, late in enumerate((5, 8, 3, 0, 4))]
    got = {r.voyage_id: (r.first_voyage_id, r.chain_position, r.inherited_hours) for r in delay_chains(spark.createDataFrame(example, names)).collect()}
    assert got == {"V0": ("V0", 1, 0), "V1": ("V0", 2, 5), "V2": ("V0", 3, 3), "V4": ("V4", 1, 0)}

    draw = random.Random(1)
    rows = [(f"V{i:03}", draw.choice(["a", "a", "b", None]), draw.choice([None, -2, 0, 1, 5, 9, 9, 9]), T0 + HOUR * 6 * draw.randrange(60)) for i in range(300)]
    want = []
    for vessel in "ab":
        chain = []
        for voyage, _, late, _ in sorted((r for r in rows if r[1] == vessel and r[2] is not None), key=lambda r: (r[3], r[0])):
            chain = [*chain, (voyage, late)] if late > 0 else []
            if chain:
                want.append((voyage, vessel, late, chain[0][0], len(chain), min(late, chain[-2][1]) if len(chain) > 1 else 0))
    assert _rows(delay_chains(spark.createDataFrame(rows, names))) == sorted(want, key=repr)


def test_port_disruptions(spark):
    draw = random.Random(2)
    some_time = lambda: T0 + HOUR * draw.randrange(24 * 150)
    notices = [(draw.choice(["P", "Q", None]), draw.choice([some_time(), some_time(), None]), draw.choice(["strike", "customs", None])) for _ in range(120)]
    # One notice exactly 168 hours after another one, and one a second later than that.
    notices += [("R", T0, "strike"), ("R", T0 + HOUR * 168, "strike"), ("R", T0 + HOUR * 336 + dt.timedelta(seconds=1), "strike")]
    voyages = [(f"V{i}", draw.choice(["P", "Q", "R", None]), draw.choice([None, some_time()]), draw.choice([None, -1, 0, 4, 9])) for i in range(400)]
    voyages += [("W1", "R", T0 + HOUR * 336, 7), ("W2", "R", T0, 2)]
    want, quiet = [], HOUR * 168
    for key in {(p, c) for p, t, c in notices if None not in (p, t, c)}:
        runs = []
        for t in sorted(t for p, t, c in notices if (p, c) == key and t):
            if runs and t <= runs[-1][-1] + quiet:
                runs[-1].append(t)
            else:
                runs.append([t])
        for run in runs:
            met = [v for v in voyages if v[1] == key[0] and v[2] and run[0] <= v[2] <= run[-1] + quiet]
            late = [v[3] for v in met if v[3] and v[3] > 0]
            want.append((*key, run[0], run[-1], len(run), len(met), len(late), sum(late)))
    found = port_disruptions(
        spark.createDataFrame(notices, "port_code string, issued_at timestamp_ntz, delay_category string"),
        spark.createDataFrame(voyages, "voyage_id string, destination_port string, actual_arrival timestamp_ntz, delay_hours bigint"),
    )
    assert _rows(found) == sorted(want, key=repr)


def test_schedule_history(spark):
    names = (
        "source_file string, line_no bigint, voyage_id string, vessel_mmsi string, origin_port string, destination_port string, "
        "estimated_arrival timestamp_ntz, actual_arrival timestamp_ntz, landed_at timestamp_ntz"
    )
    landed = lambda file, line, voyage, port, day: (file, line, voyage, "7", None, port, T0, None, T0 + HOUR * 24 * day)
    rows = [
        landed("a", 2, "V1", "P", 0), landed("a", 3, "V1", None, 0), landed("b", 2, "V1", None, 1), landed("c", 2, "V1", "P", 2),
        landed("d", 2, "V1", None, 3), landed("d", 2, "V1", None, 4), landed("a", 9, None, "P", 0), landed("a", 5, "V2", None, 5),
    ]
    got = [(r.voyage_id, r.version, r.destination_port, r.valid_from, r.valid_to) for r in schedule_history(spark.createDataFrame(rows, names)).collect()]
    day = [T0 + HOUR * 24 * n for n in range(6)]
    assert sorted(got, key=repr) == sorted(
        [("V1", 1, None, day[0], day[2]), ("V1", 2, "P", day[2], day[3]), ("V1", 3, None, day[3], None), ("V2", 1, None, day[5], None)], key=repr
    )


def test_delay_warnings_follow_arrivals_and_revisions(spark, tmp_path):
    header = "voyage_id,vessel_mmsi,origin_port,destination_port,estimated_arrival,actual_arrival"
    schedule = lambda file, *rows: [(f"schedules/{file}.csv", n, row) for n, row in enumerate([header, *rows], 1)]
    notice = lambda file, doc, port, issued, text: [
        (f"port_notices/{file}.json", 1, f'{{"doc_id": "{doc}", "port_code": "{port}", "issued_at": "{issued}", "doc_text": "{text}"}}')
    ]
    lake, ckpt = Lake(spark, str(tmp_path / "lake")), str(tmp_path / "ckpt")
    folders = [str(tmp_path / name) for name in ("schedules", "notices")]
    strike = "Berths are closed due to a dockworker strike."

    def land(schedules=(), notices=()):
        for folder, rows in zip(folders, (schedules, notices)):
            lines_df(spark, rows).write.mode("append").parquet(folder)
        pipeline.drain([warnings.start_delay_warnings(lake, *folders, ckpt)])
        return {(r.voyage_id, r.doc_id) for r in warnings.delay_warnings(lake).collect()}

    assert warnings.delay_warnings(lake).count() == 0
    due = "2026-03-10 00:00:00"
    assert land(schedule("a", f"V1,7,X,P,{due},", f"V2,7,X,P,{due},", f"V3,7,X,Q,{due},", "V4,7,X,P,2026-03-20 00:00:00,")) == set()
    assert land(notices=notice("a", "N1", "P", "2026-03-03 00:00:00", strike) + notice("b", "N2", "P", "2026-03-02 23:59:59", strike)) == {("V1", "N1"), ("V2", "N1")}
    # V1 arrives, V3 turns to the port, and a repeated row changes nothing.
    arrived = schedule("b", f"V1,7,X,P,{due},2026-03-10 02:00:00", f"V3,7,X,P,{due},", f"V2,7,X,P,{due},")
    assert land(arrived) == {("V2", "N1"), ("V3", "N1")}
    versions = lake.versions(warnings.WARNINGS)
    assert land() == {("V2", "N1"), ("V3", "N1")}
    assert lake.versions(warnings.WARNINGS) == versions or len(versions) == pipeline.KEPT_VERSIONS
    # A revision names no cause any more.
    assert land(notices=notice("c", "N1", "P", "2026-03-03 00:00:00", "All is well.")) == set()
