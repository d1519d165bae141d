"""Stored tables: versions, loads that a build has seen, and several lakes in one session."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import lines_df
from voyagelake import jobs
from voyagelake.plans import medallion
from voyagelake.sources.lake import Lake
from voyagelake.sources.landing import LandingArea

HEADER = ("schedules/a.csv", 1, "voyage_id,vessel_mmsi,origin_port,destination_port,estimated_arrival,actual_arrival")


def _landed_schedules(spark, root, name, voyages):
    # Made-up voyages of one landed file.
    rows = [HEADER, *[(name, n + 2, f"{v},7,QZAAA,QZBBB,2026-03-01 00:00:00,") for n, v in enumerate(voyages)]]
    lines_df(spark, rows).write.mode("append").parquet(LandingArea(spark, root).table_path("schedule_lines"))


def test_earlier_results_stay_readable_and_current_after_a_rebuild(spark, tmp_path):
    root = str(tmp_path / "landing")
    _landed_schedules(spark, root, "schedules/a.csv", ["V1", "V2"])
    first = jobs.schedule_delay_hours(spark, root)
    _landed_schedules(spark, root, "schedules/b.csv", ["V3"])
    assert jobs.schedule_delay_hours(spark, root).count() == 3
    assert first.count() == 2


def test_build_cut_off_leaves_the_version_before(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    assert lake.overwrite(spark.range(3), "silver.numbers") == 3
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made-up failure"):
        lake.overwrite(broken, "silver.numbers")
    assert lake.count("silver.numbers") == 3


def test_streams_keep_few_versions(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    for n in range(5):
        lake.overwrite(spark.range(n), "gold.numbers", keep=2)
    assert len(lake.versions("gold.numbers")) == 2 and lake.count("gold.numbers") == 4


def test_silver_follows_every_load(spark, tmp_path):
    root, lake = str(tmp_path / "landing"), Lake(spark, str(tmp_path / "lake"))
    landing = LandingArea(spark, root)
    _landed_schedules(spark, root, "schedules/a.csv", ["V1", "V2"])
    medallion.load_new_files(lake, landing, ["schedules"])
    _landed_schedules(spark, root, "schedules/b.csv", ["V3"])
    medallion.load_new_files(lake, landing, ["schedules"])
    # A build from the first load that ends after the second one appeared.
    seen = lake.spark.read.parquet(lake.batch_path("bronze.vessel_schedules", sorted(lake.batches("bronze.vessel_schedules"))[0]))
    medallion.replace(lake, seen, medallion.SILVER_SCHEDULES, "older-loads")
    assert medallion.current(lake, landing, medallion.SILVER_SCHEDULES)[0].count() == 3


def test_landing_areas_have_tables_of_their_own(spark, tmp_path):
    roots = [str(tmp_path / name) for name in "ab"]
    for n, root in enumerate(roots):
        _landed_schedules(spark, root, "schedules/a.csv", ["V1", "V2"][: n + 1])
        jobs.schedule_delay_hours(spark, root)
    names = [jobs.lake_for(spark, root).published(medallion.SILVER_SCHEDULES) for root in roots]
    assert [spark.table(n).count() for n in names] == [1, 2]
