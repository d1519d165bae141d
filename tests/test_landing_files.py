"""Raw landed text files read as line tables, in batch and as a stream."""

import json

from tests.conftest import lines_df
from voyagelake.sources import landing, loads
from voyagelake.sources.landing import read_text_files


def _write(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_read_text_files_numbers_lines(spark, tmp_path):
    root = tmp_path / "landing"
    _write(root / "ais" / "2026" / "01" / "a.json", [json.dumps({"vessel_mmsi": "1"}), "", "[]", "{bad"])
    _write(root / "ais" / "2026" / "01" / "b.json.tmp", [json.dumps({"vessel_mmsi": "stray"})])
    _write(root / "ais" / "2026" / "02" / "c.json", [json.dumps([{"vessel_mmsi": "2"}, {"vessel_mmsi": "3"}])])
    lines = read_text_files(spark, str(root / "ais"))
    got = sorted((r.source_file.rsplit("/", 1)[-1], r.line_no, r.raw_line) for r in lines.collect())
    assert ("a.json", 1, '{"vessel_mmsi": "1"}') in got and ("a.json", 4, "{bad") in got
    cands = loads.candidates(lines, "ais")
    assert loads.accepted(cands, "ais").count() == 3
    assert [r.reason for r in loads.rejected(cands, "ais").collect()] == ["unparseable"]
    only_jan = read_text_files(spark, str(root / "ais"), glob="*.json", pattern=r"/2026/01/")
    assert {r.source_file.rsplit("/", 1)[-1] for r in only_jan.collect()} == {"a.json"}


def test_stream_text_files_once(spark, tmp_path):
    root = tmp_path / "landing"
    _write(root / "a.json", [json.dumps({"vessel_mmsi": "1"})])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        q = (
            read_text_files(spark, str(root), stream=True, glob="*.json")
            .writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
            .trigger(availableNow=True).start()
        )
        q.awaitTermination()

    run()
    _write(root / "b.json", [json.dumps({"vessel_mmsi": "2"}), json.dumps({"vessel_mmsi": "3"})])
    run()
    run()
    rows = spark.read.parquet(out).collect()
    assert sorted((r.source_file.rsplit("/", 1)[-1], r.line_no) for r in rows if r.raw_line) == [
        ("a.json", 1), ("b.json", 1), ("b.json", 2)
    ]


def test_tasks_get_no_more_lines_as_a_table_grows(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(landing, "LINES_PER_TASK", 10)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100b")  # many splits of one row group
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    lines_df(spark, [("a.json", n, "{}") for n in range(1000)]).coalesce(1).write.parquet(f"{tmp_path}/ais_lines.parquet")
    try:
        lines = landing.LandingArea(spark, str(tmp_path)).lines("ais")
        assert lines.rdd.getNumPartitions() == 100 and lines.count() == 1000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_even_splits_with_too_many_lines_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(landing, "LINES_PER_TASK", 10)
    rows = spark.range(0, 1600, 1, spark.sparkContext.defaultParallelism)
    dealt = landing.spread(rows)
    assert dealt.rdd.getNumPartitions() == 160
    assert sorted(r.id for r in dealt.collect()) == list(range(1600))
