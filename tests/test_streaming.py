"""Incremental loads and Silver streams equal the batch operators."""

import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import lines_df
from voyagelake.operators import silver
from voyagelake.plans import medallion
from voyagelake.sources import loads
from voyagelake.sources.lake import Lake
from voyagelake.sources.landing import LandingArea
from voyagelake.streaming import pipeline


def _ais_line(i):
    return json.dumps({"vessel_mmsi": str(100 + i % 3), "speed_knots": float(i), "position_ts": "2026-01-01 00:00:00"})


def test_stream_waves_equal_batch(spark, tmp_path):
    # Made-up landed files: two waves, a stray file and one broken line.
    wave1 = [("ais/a.json", n, _ais_line(n)) for n in range(1, 6)] + [("ais/a.txt", 1, _ais_line(99))]
    wave2 = [("ais/b.json", n, _ais_line(10 + n)) for n in range(1, 4)] + [("ais/b.json", 4, "{broken")]
    landing = str(tmp_path / "landing")
    lake = Lake(spark, str(tmp_path / "lake"))
    ckpt = str(tmp_path / "ckpt")

    def run():
        pipeline.drain([pipeline.start_landing_load(spark, landing, "ais", lake, f"{ckpt}/load")])
        pipeline.drain([pipeline.start_silver_stream(lake, "ais", f"{ckpt}/silver")])

    lines_df(spark, wave1).write.mode("append").parquet(landing)
    run()
    lines_df(spark, wave2).write.mode("append").parquet(landing)
    run()
    silver_rows = lake.table(pipeline.STREAMED_TABLES["ais"])
    before = sorted(map(tuple, silver_rows.collect()))
    run()  # nothing new: the restart must not change anything
    after = sorted(map(tuple, lake.table(pipeline.STREAMED_TABLES["ais"]).collect()))
    assert before == after

    batch = silver.flatten_ais(loads.load_ais(lines_df(spark, wave1 + wave2)))
    assert after == sorted(map(tuple, batch.collect()))
    assert len(after) == 8
    counts = {r.source: r for r in pipeline.load_counts(lake, ["ais"]).collect()}
    assert counts["ais"].files_loaded == 2
    assert counts["ais"].records_loaded == 8 and counts["ais"].records_rejected == 1


def test_replayed_batch_is_idempotent(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lines = lines_df(spark, [("ais/a.json", 1, _ais_line(1)), ("ais/a.json", 2, _ais_line(2))])
    pipeline.load_lines(lake, lines, "ais", "load-7")
    pipeline.load_lines(lake, lines, "ais", "load-7")
    assert lake.count(pipeline.BRONZE_TABLES["ais"]) == 2
    assert lake.table(pipeline.BRONZE_TABLES["ais"]).where(F.col("line_no") == 1).count() == 1


def _two_files():
    # Made-up position reports.
    return [("ais/a.json", 1, _ais_line(1)), ("ais/a.json", 2, _ais_line(2)), ("ais/b.json", 1, _ais_line(3))]


def _streamed(spark, lake, ckpt):
    pipeline.drain([pipeline.start_silver_stream(lake, "ais", ckpt)])
    return sorted(map(tuple, lake.table(pipeline.STREAMED_TABLES["ais"]).collect()))


def test_load_repeated_after_its_reader_ran(spark, tmp_path):
    lake, lines = Lake(spark, str(tmp_path / "lake")), lines_df(spark, _two_files())
    expected = sorted(map(tuple, silver.flatten_ais(loads.load_ais(lines)).collect()))
    for _ in range(2):
        pipeline.load_lines(lake, lines, "ais", "load-0")
        assert _streamed(spark, lake, str(tmp_path / "ckpt")) == expected


def test_load_cut_off_before_its_bronze_write_is_finished(spark, tmp_path, monkeypatch):
    lake, landing = Lake(spark, str(tmp_path / "lake")), LandingArea(spark, str(tmp_path))
    lines_df(spark, _two_files()).write.parquet(landing.table_path("ais_lines"))
    append = Lake.append_batch

    def failing(self, df, table, batch_id):
        if table == pipeline.BRONZE_TABLES["ais"]:
            raise OSError("made-up failure")
        append(self, df, table, batch_id)

    with monkeypatch.context() as patched:
        patched.setattr(Lake, "append_batch", failing)
        with pytest.raises(OSError):
            medallion.load_new_files(lake, landing, ["ais"])
    lines_df(spark, [("ais/c.json", 1, _ais_line(4))]).write.mode("append").parquet(landing.table_path("ais_lines"))
    for _ in range(2):
        medallion.load_new_files(lake, landing, ["ais"])
        rows = lake.table(pipeline.BRONZE_TABLES["ais"]).select("source_file", "line_no").collect()
        assert sorted(map(tuple, rows)) == [("ais/a.json", 1), ("ais/a.json", 2), ("ais/b.json", 1), ("ais/c.json", 1)]
    assert spark.table("bronze.ais_positions").count() == 4


def test_path_that_lands_twice_loads_once(spark, tmp_path):
    lake, landing = Lake(spark, str(tmp_path / "lake")), str(tmp_path / "landing")
    for _ in range(2):
        lines_df(spark, _two_files()).write.mode("append").parquet(landing)
        pipeline.drain([pipeline.start_landing_load(spark, landing, "ais", lake, str(tmp_path / "ckpt"))])
        assert lake.count(pipeline.BRONZE_TABLES["ais"]) == 3


def test_batch_build_leaves_the_streamed_table_whole(spark, tmp_path):
    lake, ckpt = Lake(spark, str(tmp_path / "lake")), str(tmp_path / "ckpt")
    pipeline.load_lines(lake, lines_df(spark, _two_files()), "ais", "load-0")
    assert len(_streamed(spark, lake, ckpt)) == 3
    assert medallion.build(lake, medallion.SILVER_AIS) == 3
    pipeline.load_lines(lake, lines_df(spark, [("ais/c.json", 1, _ais_line(4))]), "ais", "load-1")
    assert len(_streamed(spark, lake, ckpt)) == 4


def test_latest_positions_do_not_depend_on_arrival_order(spark, tmp_path):
    import datetime as dt
    import random

    from voyagelake.streaming import positions

    # Made-up reports: unknown places, ties in time, missing vessels and a null speed.
    draw, reports = random.Random(1), []
    for n in range(60):
        fields = {
            "vessel_mmsi": draw.choice(["1", "2", "3", None]), "vessel_name": f"n{n}", "latitude": draw.choice([10.5, 91, 20.0]),
            "longitude": draw.choice([30.0, 181]), "position_ts": f"2026-01-{draw.randrange(1, 5):02} 00:00:00", "speed_knots": draw.choice([None, n]),
        }
        reports.append((f"ais/{n // 6}.json", n % 6 + 1, dt.datetime(2026, 3, 1 + n // 12), json.dumps(fields)))
    want = {}
    for file, line, landed, raw in reports:
        r = json.loads(raw)
        if r["vessel_mmsi"] and r["latitude"] < 91 and r["longitude"] < 181:
            order = (r["position_ts"], landed, file, line)
            want[r["vessel_mmsi"]] = max(want.get(r["vessel_mmsi"], (order, r["vessel_name"])), (order, r["vessel_name"]))

    names = "source_file string, line_no bigint, landed_at timestamp, raw_line string"
    for seed in range(2):
        lake, landing, ckpt = Lake(spark, str(tmp_path / f"lake{seed}")), str(tmp_path / f"landing{seed}"), str(tmp_path / f"ckpt{seed}")
        assert positions.latest_positions(lake).count() == 0
        files = random.Random(seed).sample(range(10), 10)
        for wave in (files[:4], files[4:], []):
            rows = [r for r in reports if int(r[0][4:-5]) in wave]
            if rows:
                spark.createDataFrame(rows, names).write.mode("append").parquet(landing)
            versions = len(lake.versions(positions.LATEST_POSITIONS))
            pipeline.drain([positions.start_latest_positions(lake, landing, ckpt)])
            assert rows or len(lake.versions(positions.LATEST_POSITIONS)) == versions
        positions.merge_positions(lake, spark.createDataFrame(reports[:20], names))  # a repeated batch
        assert {r.vessel_mmsi: r.vessel_name for r in positions.latest_positions(lake).collect()} == {v: name for v, (_, name) in want.items()}
