"""The delay classifier on made-up feature rows."""

import random

import pytest

from voyagelake.plans import model


def _features(spark, n=300, single_class=False):
    rng = random.Random(1)
    rows = []
    for i in range(n):
        days = rng.randint(-60, 30)
        route = rng.uniform(-5, 20)
        wx = rng.uniform(0, 1)
        port = rng.randint(0, 10)
        label = 0 if single_class else int(route + 10 * wx + rng.uniform(-3, 3) > 10)
        rows.append((f"V{i}", days, route, wx, port, label))
    rows.append(("VNULL", None, 1.0, 0.5, 2, 1))
    return spark.createDataFrame(
        rows,
        "voyage_id string, days_to_arrival bigint, route_historical_delay_avg double, "
        "weather_risk_score double, port_congestion_index bigint, is_delayed int",
    )


def test_train_predict_reload(spark, tmp_path):
    feats = _features(spark)
    result = model.train(feats)
    assert result.training_rows == 300
    scored = model.predict(result.model, feats).collect()
    assert len(scored) == 301
    for r in scored:
        if r.voyage_id == "VNULL":
            assert r.probability is None and r.predicted_is_delayed is None
            continue
        p = r.probability
        assert 0 <= p["1"] <= 1 and abs(p["0"] + p["1"] - 1) < 1e-9
        assert r.predicted_is_delayed == (1 if p["1"] > 0.5 else 0)
    path = str(tmp_path / "m")
    model.save(result.model, path)
    again = {r.voyage_id: r.probability for r in model.predict(model.load(path), feats).collect()}
    assert all(again[r.voyage_id] == r.probability for r in scored)
    auc = model.auc(model.predict(result.model, feats))
    assert auc > 0.6


def test_single_class_is_refused(spark):
    with pytest.raises(ValueError):
        model.train(_features(spark, single_class=True))
