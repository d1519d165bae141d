"""Whole-lake refresh: counts match the standalone jobs and a re-run changes nothing."""

import os

from voyagelake import jobs


def test_refresh_is_idempotent(spark, test_data_dir):
    root = os.path.join(test_data_dir, "sf0.001")
    first = {r.table_name: r.row_count for r in jobs.medallion_refresh(spark, root, "2026-06-01 00:00:00").collect()}
    second = {r.table_name: r.row_count for r in jobs.medallion_refresh(spark, root, "2026-06-01 00:00:00").collect()}
    assert first == second
    assert first["bronze.ais_positions"] == jobs.load_ais_json(spark, root).count()
    assert first["bronze.vessel_schedules"] == jobs.load_schedules_csv(spark, root).count()
    assert first["silver.ais_positions"] == first["bronze.ais_positions"]
    assert first["gold.voyage_delay_analysis"] == jobs.voyage_delay_analysis(spark, root).count()
    assert first["gold.delay_features"] == first["silver.vessel_schedules"]
    audit = [tuple(r) for r in jobs.silver_row_audit(spark, root).collect()]
    assert [a[0] for a in audit] == ["AIS flatten", "Schedules", "Weather flatten"]
    assert all(a[1] == a[2] for a in audit)
