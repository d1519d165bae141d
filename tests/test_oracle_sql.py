"""Queries against their plain-SQL restatements, run in DuckDB."""

import os

import duckdb
import pytest

from voyagelake import jobs
from voyagelake.operators.search import TOP_K_SIMILAR_SQL


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_top_k_similar_matches_sql(spark, test_data_dir, scale):
    root = os.path.join(test_data_dir, scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{root}/embeddings.parquet')")
    want = con.execute(TOP_K_SIMILAR_SQL).fetchall()
    got = [(r.vec_id, r.similarity) for r in jobs.top_k_similar(spark, root).collect()]
    assert [g[0] for g in got] == [w[0] for w in want]
    for (_, s), (_, t) in zip(got, want):
        assert s == pytest.approx(t, abs=1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_notices_by_port_matches_sql(spark, test_data_dir, scale):
    from voyagelake.operators.rollups import NOTICES_BY_PORT_SQL

    root = os.path.join(test_data_dir, scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW notice_lines AS SELECT * FROM read_parquet('{root}/notice_lines.parquet')")
    want = sorted(con.execute(NOTICES_BY_PORT_SQL).fetchall(), key=str)
    got = sorted((tuple(r) for r in jobs.notices_by_port(spark, root).collect()), key=str)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_delay_by_route_matches_sql(spark, test_data_dir, scale):
    from voyagelake.operators.rollups import DELAY_BY_ROUTE_SQL

    root = os.path.join(test_data_dir, scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW schedule_lines AS SELECT * FROM read_parquet('{root}/schedule_lines.parquet')")

    def norm(r):
        return (r[0], r[1], None if r[2] is None else round(r[2], 9))

    want = sorted((norm(r) for r in con.execute(DELAY_BY_ROUTE_SQL).fetchall()), key=str)
    got = sorted((norm(tuple(r)) for r in jobs.delay_by_route(spark, root).collect()), key=str)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_weather_by_voyage_matches_sql(spark, test_data_dir, scale):
    from voyagelake.operators.rollups import WEATHER_BY_VOYAGE_SQL

    root = os.path.join(test_data_dir, scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW weather_lines AS SELECT * FROM read_parquet('{root}/weather_lines.parquet')")

    def norm(r):
        return tuple(None if x is None else round(x, 9) if isinstance(x, float) else x for x in r)

    want = sorted((norm(r) for r in con.execute(WEATHER_BY_VOYAGE_SQL).fetchall()), key=str)
    got = sorted((norm(tuple(r)) for r in jobs.weather_by_voyage(spark, root).collect()), key=str)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_load_rejects_matches_sql(spark, test_data_dir, scale):
    from voyagelake.sources.loads import LOAD_REJECTS_SQL

    root = os.path.join(test_data_dir, scale)
    con = duckdb.connect()
    for table in ["ais_lines", "weather_lines", "schedule_lines", "notice_lines", "media_lines"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    want = sorted(con.execute(LOAD_REJECTS_SQL).fetchall(), key=str)
    got = sorted((tuple(r) for r in jobs.load_rejects(spark, root).collect()), key=str)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_ais_by_vessel_matches_sql(spark, test_data_dir, scale):
    from voyagelake.operators.rollups import AIS_BY_VESSEL_SQL

    root = os.path.join(test_data_dir, scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ais_lines AS SELECT * FROM read_parquet('{root}/ais_lines.parquet')")

    def norm(r):
        return tuple(None if x is None else round(x, 9) if isinstance(x, float) else x for x in r)

    want = sorted((norm(r) for r in con.execute(AIS_BY_VESSEL_SQL).fetchall()), key=str)
    got = sorted((norm(tuple(r)) for r in jobs.ais_by_vessel(spark, root).collect()), key=str)
    assert got == want


def _row_level(scale, test_data_dir, sql):
    root = os.path.join(test_data_dir, scale)
    con = duckdb.connect()
    for table in ["schedule_lines", "weather_lines", "notice_lines"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return root, con.execute(sql).fetchall()


def _norm_rows(rows):
    def cell(x):
        return None if x is None else round(x, 9) if isinstance(x, float) else x

    return sorted((tuple(cell(x) for x in r) for r in rows), key=str)


@pytest.mark.parametrize(
    "name",
    [
        "schedule_delay_hours", "filter_delayed", "weather_risk_score", "delay_risk_score",
        "join_port_queue", "join_weather", "join_route_history",
    ],
)
def test_row_level_jobs_match_sql(spark, test_data_dir, name):
    from voyagelake.operators.joins import JOIN_PORT_QUEUE_SQL, JOIN_ROUTE_HISTORY_SQL, JOIN_WEATHER_SQL
    from voyagelake.operators.silver import SCHEDULE_DELAY_HOURS_SQL
    from voyagelake.plans.gold import DELAY_RISK_SCORE_SQL, FILTER_DELAYED_SQL, WEATHER_RISK_SCORE_SQL

    sql = {
        "schedule_delay_hours": SCHEDULE_DELAY_HOURS_SQL,
        "filter_delayed": FILTER_DELAYED_SQL,
        "weather_risk_score": WEATHER_RISK_SCORE_SQL,
        "delay_risk_score": DELAY_RISK_SCORE_SQL,
        "join_port_queue": JOIN_PORT_QUEUE_SQL,
        "join_weather": JOIN_WEATHER_SQL,
        "join_route_history": JOIN_ROUTE_HISTORY_SQL,
    }[name]
    root, want = _row_level("sf0.01", test_data_dir, sql)
    got = [tuple(r) for r in getattr(jobs, name)(spark, root).collect()]
    assert _norm_rows(got) == _norm_rows(want)


@pytest.mark.parametrize("name", ["load_port_notices", "load_media_catalog", "flatten_weather"])
def test_record_level_jobs_match_sql(spark, test_data_dir, name):
    from voyagelake.operators.silver import FLATTEN_WEATHER_SQL
    from voyagelake.sources.loads import LOAD_MEDIA_CATALOG_SQL, LOAD_PORT_NOTICES_SQL

    sql = {
        "load_port_notices": LOAD_PORT_NOTICES_SQL,
        "load_media_catalog": LOAD_MEDIA_CATALOG_SQL,
        "flatten_weather": FLATTEN_WEATHER_SQL,
    }[name]
    root = os.path.join(test_data_dir, "sf0.01")
    con = duckdb.connect()
    for table in ["weather_lines", "notice_lines", "media_lines"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    want = con.execute(sql).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, root).collect()]
    assert _norm_rows(got) == _norm_rows(want)
