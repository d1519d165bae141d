"""Catalog reports: media per type and the latest notice revision."""

import datetime as dt

from voyagelake.operators import rollups


def test_media_by_type(spark):
    media = spark.createDataFrame(
        [("a", "jpg", 10), ("b", "jpg", -1), ("c", "JPG", 5), ("d", None, 7), ("e", "jpg", 30)],
        "file_name string, file_type string, size_bytes bigint",
    )
    got = {r.file_type: tuple(r)[1:] for r in rollups.media_by_type(media).collect()}
    assert got == {"jpg": (3, 2, 40, 30), "JPG": (1, 1, 5, 5), None: (1, 1, 7, 7)}


def test_latest_by_key(spark):
    t = dt.datetime
    rows = spark.createDataFrame(
        [
            ("N1", "P1", "old", t(2026, 1, 1), "f1", 1, 0),
            ("N1", "P2", "new", t(2026, 2, 1), "f2", 5, 0),
            ("N1", "P3", "same time, later line", t(2026, 2, 1), "f2", 6, 0),
            ("N2", "P1", "only", t(2026, 1, 1), "f1", 2, 0),
            (None, "P9", "no id", t(2026, 3, 1), "f3", 1, 0),
        ],
        "doc_id string, port_code string, doc_text string, landed_at timestamp, "
        "source_file string, line_no bigint, element_no int",
    )
    got = {
        r.doc_id: (r.port_code, r.doc_text, r.versions)
        for r in rollups.latest_by_key(
            rows, "doc_id", ["landed_at", "source_file", "line_no", "element_no"],
            ["doc_id", "port_code", "doc_text"],
        ).collect()
    }
    assert got == {"N1": ("P3", "same time, later line", 3), "N2": ("P1", "only", 1)}


def test_position_gaps(spark):
    from voyagelake.operators.rollups import position_gaps

    at = lambda day, hour: f"2026-03-{day:02} {hour:02}:00:00"
    rows = [("a", at(1, 0)), ("a", at(1, 6)), ("a", at(1, 6)), ("a", at(1, 12)), ("b", at(1, 23)), ("b", at(4, 1)), ("b", at(4, 2))]
    rows += [("c", at(2, 2)), ("c", at(2, 2)), ("c", None), ("d", None), (None, at(1, 1)), (None, at(9, 1))]
    table = spark.createDataFrame(rows, "vessel_mmsi string, t string").selectExpr("vessel_mmsi", "cast(t as timestamp_ntz) position_ts")
    found = {r.vessel_mmsi: (str(r.gap_start), str(r.gap_end), r.gap_hours) for r in position_gaps(table).collect()}
    none = ("None", "None", None)
    assert found == {"a": (at(1, 0), at(1, 6), 6.0), "b": (at(1, 23), at(4, 1), 50.0), "c": none, "d": none}
