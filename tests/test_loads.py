"""Bronze loads: records, refusals and stray files."""

import datetime as dt

from tests.conftest import lines_df
from voyagelake.sources import loads

# Made-up landing lines for the test, including deliberately broken ones.
JSON_LINES = [
    ("ais/f.json", 1, '{"vessel_mmsi":"1","latitude":1.5}'),
    ("ais/f.json", 2, '[{"vessel_mmsi":"2"},{"vessel_mmsi":"3"}]'),
    ("ais/f.json", 3, "[]"),
    ("ais/f.json", 4, ""),
    ("ais/f.json", 5, '{"vessel_mmsi":"4",'),
    ("ais/f.json", 6, "5"),
    ("ais/f.json", 7, "null"),
    ("ais/f.json", 8, '[{"vessel_mmsi":"5"},7,null]'),
    ("ais/f.json", 9, '{"vessel_mmsi":"6","latitude":"bad"}'),
    ("ais/f.json", 10, '[{"latitude":"n/a"},{"vessel_mmsi":"7","position_ts":"2026-02-30 00:00:00"}]'),
    ("ais/f.json", 11, '{"vessel_mmsi":"8","position_ts":1767225600}'),
    ("ais/f.json", 12, '{"vessel_mmsi":"9","Latitude":"bad"}'),
    ("ais/f.txt", 1, '{"vessel_mmsi":"stray"}'),
    ("ais/f.json.tmp", 1, '{"vessel_mmsi":"stray"}'),
]


def test_json_records_and_rejects(spark):
    lines = lines_df(spark, JSON_LINES)
    cands = loads.candidates(lines, "ais")
    accepted = sorted(
        (r.source_file, r.line_no, r.element_no)
        for r in loads.accepted(cands, "ais").collect()
    )
    assert accepted == [
        ("ais/f.json", 1, 0),
        ("ais/f.json", 2, 0),
        ("ais/f.json", 2, 1),
        ("ais/f.json", 8, 0),
        ("ais/f.json", 12, 0),
    ]
    rejected = sorted(
        (r.line_no, -1 if r.element_no is None else r.element_no, r.reason)
        for r in loads.rejected(cands, "ais").collect()
    )
    assert rejected == [
        (5, -1, "unparseable"),
        (6, -1, "not_object"),
        (7, -1, "not_object"),
        (8, 1, "not_object"),
        (8, 2, "not_object"),
        (9, 0, "bad_value"),
        (10, 0, "bad_value"),
        (10, 1, "bad_value"),
        (11, 0, "bad_value"),
    ]


# Made-up schedule CSV lines for the test.
CSV_LINES = [
    ("schedules/s.csv", 1, "VOYAGE_ID,VESSEL_MMSI,ORIGIN_PORT,DESTINATION_PORT,ESTIMATED_ARRIVAL,ACTUAL_ARRIVAL"),
    ("schedules/s.csv", 2, 'V1,"1",A,"Q0A1B, OUTER ANCHORAGE",2026-01-01 10:00:00,'),
    ("schedules/s.csv", 3, 'V2,NULL,"",B,2026-01-01T10:00:00.5,"NULL"'),
    ("schedules/s.csv", 4, '"V""3",1,A,B,,'),
    ("schedules/s.csv", 5, "V4,1,A,B,2026-02-30 10:00:00,"),
    ("schedules/s.csv", 6, "V5,1,A,B,tbd,"),
    ("schedules/s.csv", 7, "V6,1,A,B,2026-01-01 10:00:00"),
    ("schedules/s.csv", 8, "V7,1,A,B,2026-01-01 10:00:00,,EXTRA"),
    ("schedules/s.csv", 9, ",1,A,B,,"),
    ("schedules/s.csv", 10, ""),
    ("schedules/s.csv.bak", 2, "V9,1,A,B,,"),
]


def test_csv_rows_and_rejects(spark):
    cands = loads.candidates(lines_df(spark, CSV_LINES), "schedules")
    got = {r.line_no: r for r in loads.accepted(cands, "schedules").collect()}
    assert sorted(got) == [2, 3, 4, 9]
    assert got[2].destination_port == "Q0A1B, OUTER ANCHORAGE"
    assert got[2].vessel_mmsi == "1" and got[2].actual_arrival is None
    assert got[2].estimated_arrival == dt.datetime(2026, 1, 1, 10, 0, 0)
    assert got[3].vessel_mmsi is None and got[3].origin_port is None
    assert got[3].estimated_arrival == dt.datetime(2026, 1, 1, 10, 0, 0, 500000)
    assert got[3].actual_arrival is None
    assert got[4].voyage_id == 'V"3'
    assert got[9].voyage_id is None
    rejected = sorted((r.line_no, r.reason, r.element_no) for r in loads.rejected(cands, "schedules").collect())
    assert rejected == [
        (5, "bad_value", None),
        (6, "bad_value", None),
        (7, "field_count", None),
        (8, "field_count", None),
    ]


def test_typed_notice_and_media_fields(spark):
    notices = lines_df(spark, [
        ("port_notices/n.json", 1, '{"doc_id":12,"port_code":"QZMAR","doc_text":" Text\\u00a0kept ","issued_at":"2026-01-01 00:00:00+02:00","pages":3}'),
        ("port_notices/n.json", 2, '{"doc_id":"N2","issued_at":"next tuesday"}'),
    ])
    got = loads.load_notices(notices).collect()
    assert len(got) == 1
    assert got[0].doc_id == "12" and got[0].doc_text == " Text kept "
    assert got[0].issued_at == dt.datetime(2026, 1, 1, 0, 0, 0)
    media = lines_df(spark, [
        ("media/m.json", 1, '{"file_name":"a.jpg","size_bytes":5000000000}'),
        ("media/m.json", 2, '{"file_name":"b.jpg","size_bytes":"-1","file_type":"JPG"}'),
        ("media/m.json", 3, '{"file_name":"c.jpg","size_bytes":"n/a"}'),
    ])
    rows = {r.file_name: r for r in loads.load_media(media).collect()}
    assert rows["a.jpg"].size_bytes == 5_000_000_000
    assert rows["b.jpg"].size_bytes == -1 and rows["b.jpg"].file_type == "JPG"
    assert "c.jpg" not in rows


def test_text_after_a_json_value_is_refused(spark):
    # Made-up broken lines: each holds a whole value and something after it.
    bad = ['{"vessel_mmsi":"1"}{"vessel_mmsi":"2"}', '{"vessel_mmsi":"1"} trailing', '{"vessel_mmsi":"1"},', '[{"vessel_mmsi":"1"}]]', "1, 2"]
    good = ['{"vessel_mmsi":"1"}  ', ' [{"vessel_mmsi":"1"}]\t']
    lines = lines_df(spark, [("ais/f.json", i, raw) for i, raw in enumerate(bad + good)])
    cands = loads.candidates(lines, "ais")
    assert sorted(r.line_no for r in loads.rejected(cands, "ais").collect()) == list(range(len(bad)))
    assert loads.accepted(cands, "ais").count() == len(good)


def test_long_quoted_field(spark):
    # A made-up port name of a megabyte, full of doubled quotes and commas.
    port = 'a"",b' * 200_000
    header = ("schedules/s.csv", 1, "voyage_id,vessel_mmsi,origin_port,destination_port,estimated_arrival,actual_arrival")
    row = ("schedules/s.csv", 2, f'K1,7,"{port}",QZTIM,2026-03-01 00:00:00,')
    found = loads.load_schedules(lines_df(spark, [header, row])).collect()
    assert [r.origin_port for r in found] == [port.replace('""', '"')]


def test_numbers_keep_all_their_digits(spark):
    from pyspark.sql import functions as F

    from voyagelake.functions.parsing import DOUBLE, STRING, json_field, json_text

    numbers = ["2e8", "1.5e-3", '"2.0E8"', "12.50", "700000021", "1.23456789012345e-05", "1.5e-13", "-4.25e-7", "1.2345e20"]
    df = spark.createDataFrame([(f'{{"a": {n}}}',) for n in numbers], "raw string").select(F.parse_json("raw").alias("v"))
    got = df.select(json_text(F.col("v"), "a", STRING).alias("text"), json_field(F.col("v"), "a", DOUBLE).value.alias("double")).collect()
    assert [r.text for r in got] == [
        "200000000", "0.0015", "2.0E8", "12.5", "700000021", "0.0000123456789012345", "0.00000000000015", "-0.000000425", "123450000000000000000",
    ]
    assert [r.double for r in got] == [float(n.strip('"')) for n in numbers]
