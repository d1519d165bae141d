"""The loads over the shipped landing tables, against a plain-Python reading."""

import datetime as dt
import json
import os
import re

import pandas as pd
import pytest

from voyagelake import jobs

DEC = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
TS = re.compile(r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")
AIS = [("vessel_mmsi", "s"), ("vessel_name", "s"), ("latitude", "d"), ("longitude", "d"),
       ("position_ts", "t"), ("speed_knots", "d"), ("nav_status", "s")]


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _cast(v, kind):
    s = _text(v)
    if s is None or kind == "s":
        return s
    if kind == "d":
        return float(s) if DEC.match(s) else "BAD"
    m = TS.match(s)
    if not m:
        return "BAD"
    try:
        base = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return "BAD"
    frac = (m.group(3) or ".")[1:]
    return base.replace(microsecond=int((frac + "000000")[:6]) if frac else 0)


def _plain_flatten_ais(path):
    df = pd.read_parquet(path)
    out, rejected = [], 0
    for f, raw in zip(df.source_file, df.raw_line):
        if not f.endswith(".json") or not raw.strip():
            continue
        try:
            v = json.loads(raw)
        except ValueError:
            rejected += 1
            continue
        elems = [v] if isinstance(v, dict) else v if isinstance(v, list) else None
        if elems is None:
            rejected += 1
            continue
        for e in elems:
            if not isinstance(e, dict):
                rejected += 1
                continue
            vals = tuple(_cast(e.get(k), kind) for k, kind in AIS)
            if "BAD" in vals:
                rejected += 1
                continue
            out.append(vals)
    return out, rejected


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_flatten_ais_matches_plain_python(spark, test_data_dir, scale):
    root = os.path.join(test_data_dir, scale)
    want, rejected = _plain_flatten_ais(os.path.join(root, "ais_lines.parquet"))
    got = [tuple(r) for r in jobs.flatten_ais(spark, root).collect()]

    def key(row):
        return tuple("" if x is None else str(round(x, 9)) if isinstance(x, float) else str(x) for x in row)

    assert sorted(map(key, got)) == sorted(map(key, want))
    ais_rejects = jobs.load_rejects(spark, root).where("source = 'ais'").count()
    assert ais_rejects == rejected
