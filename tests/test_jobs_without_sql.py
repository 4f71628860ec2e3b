"""Jobs whose result SQL cannot state: k-means runs against the brute-force
rule, sketches against their error bounds, round trips against their input."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from tally.plans import clustering, integers, readings, speech
from tally.streaming import jobs as streams
from tests import kmeans_brute_force as ref
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def profiles(spark, folder):
    rows = spark.read.parquet(f"{folder}/day_profiles.parquet").orderBy("day", "profile_id").collect()
    ordered = sorted(rows, key=lambda r: (_neg(r["day"]), r["profile_id"]))
    return ordered


def _neg(day: str):
    return tuple(-ord(c) for c in day)


def saved(spark, folder):
    return clustering.saved_model(spark, folder)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_profile_kmeans_matches_rule(spark, name):
    folder = os.path.join(data_root(), name)
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder")
    rows = profiles(spark, folder)
    labels, model, _ = ref.run([list(r["features"]) for r in rows], seeds=[0, 1, 2, 3])
    got = clustering.profile_kmeans(spark, folder).collect()
    assert Counter((r["profile_id"], r["cluster"]) for r in got) == Counter((r["profile_id"], lab) for r, lab in zip(rows, labels))
    assert [(m["cluster"], list(m["centroid"])) for m in got[0]["model"]] == model


def test_plain_mean_variant(spark, folder):
    rows = profiles(spark, folder)
    _, model, _ = ref.run([list(r["features"]) for r in rows], seeds=[0, 1, 2, 3], anchor=False)
    got = clustering.profile_kmeans_plain_mean(spark, folder).first()
    assert [(m["cluster"], list(m["centroid"])) for m in got["model"]] == model


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_resume_one_round_and_history(spark, name):
    folder = os.path.join(data_root(), name)
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder")
    rows = profiles(spark, folder)
    vecs = [list(r["features"]) for r in rows]
    start = saved(spark, folder)
    labels, model, _ = ref.run(vecs, seeds=None, model=start, rounds=30)
    got = clustering.kmeans_resume(spark, folder).collect()
    assert Counter((r["profile_id"], r["cluster"]) for r in got) == Counter((r["profile_id"], lab) for r, lab in zip(rows, labels))
    assert [(m["cluster"], list(m["centroid"])) for m in got[0]["model"]] == model
    one_labels, one_model, _ = ref.run(vecs, seeds=None, model=start, rounds=1)
    one = {r["cluster"]: (r["members"], list(r["centroid"])) for r in clustering.kmeans_one_round(spark, folder).collect()}
    for c, vec in one_model:
        assert one[c] == (one_labels.count(c), vec)


def test_round_history_and_until_stable(spark, folder):
    rows = profiles(spark, folder)
    vecs = [list(r["features"]) for r in rows]
    _, _, history = ref.run(vecs, seeds=[0, 1, 2, 3], rounds=30)
    hist = clustering.kmeans_round_history(spark, folder).collect()
    for r in hist:
        assert dict(history[r["round"]])[r["cluster"]] == list(r["centroid"])
    assert all(r["moved"] is None for r in hist if r["round"] == 1)
    stable = clustering.kmeans_until_stable(spark, folder).collect()
    n = stable[0]["rounds_run"]
    expect = next((r for r in range(2, 31) if history[r] == history[r - 1]), 30)
    assert n == expect
    assert sorted((r["cluster"], list(r["centroid"])) for r in stable) == history[n]


def test_k_sweep_and_per_station(spark, folder):
    rows = profiles(spark, folder)
    vecs = [list(r["features"]) for r in rows]
    sweep = {r["k"]: (r["cost"], r["empty"]) for r in clustering.kmeans_k_sweep(spark, folder).collect()}
    for k in (2, 5, 8):
        labels, model, _ = ref.run(vecs, seeds=list(range(k)), k=k)
        cost = sum(ref.distance(v, dict(model)[lab]) for v, lab in zip(vecs, labels))
        empty = sum(1 for c, _ in model if c not in labels)
        assert sweep[k] == (cost, empty)
    per = clustering.kmeans_per_station(spark, folder).collect()
    for station in {r["station"] for r in rows}:
        mine = [r for r in rows if r["station"] == station]
        if len(mine) < 4:
            assert not [p for p in per if p["station"] == station]
            continue
        labels, model, _ = ref.run([list(r["features"]) for r in mine], seeds=[0, 1, 2, 3])
        got = Counter((p["profile_id"], p["cluster"]) for p in per if p["station"] == station)
        assert got == Counter((r["profile_id"], lab) for r, lab in zip(mine, labels))


def test_resume_from_clustered(spark, folder):
    rows = spark.read.parquet(f"{folder}/clustered_days.parquet").collect()
    got = {r["record_id"]: r["cluster"] for r in clustering.kmeans_resume_from_clustered(spark, folder).collect()}
    for run in {r["run_id"] for r in rows}:
        mine = [r for r in rows if r["run_id"] == run]
        start = sorted({(m["cluster"], tuple(m["centroid"])) for m in min((r["model"] for r in mine), key=lambda m: [(x["cluster"], list(x["centroid"])) for x in m])})
        labels, _, _ = ref.run([list(r["features"]) for r in mine], seeds=None, model=[(c, list(v)) for c, v in start])
        assert all(got[r["record_id"]] == lab for r, lab in zip(mine, labels))


def test_textbook_kmeans_labels_every_profile(spark, folder):
    out = clustering.kmeans_standard_profiles(spark, folder).collect()
    n = spark.read.parquet(f"{folder}/day_profiles.parquet").count()
    assert len(out) == n and {r["cluster"] for r in out} <= {0, 1, 2, 3}


def test_end_to_end_report(spark, folder):
    rep = clustering.readings_to_cluster_report(spark, folder).collect()
    assert sorted(r["position"] for r in rep) == list(range(1, len(rep) + 1))
    assert {r["cluster"] for r in rep} <= {0, 1, 2, 3}


def exact_tokens(spark, folder):
    lines = [r["line"] for r in spark.read.parquet(f"{folder}/speech_lines.parquet").collect()]
    return Counter(w for line in lines if line is not None for w in re.findall(r"[^ \t\n\r\f]+", line))


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_sketches_within_bounds(spark, name):
    folder = os.path.join(data_root(), name)
    counts = exact_tokens(spark, folder)
    total = sum(counts.values())
    est = speech.approx_vocabulary_size(spark, folder).first()["distinct_words"]
    assert abs(est - len(counts)) <= 0.02 * len(counts)
    top = {r["word"]: r["est_n"] for r in speech.approx_top_words(spark, folder).collect()}
    for w, n in counts.items():
        if n >= 0.005 * total:
            assert w in top
    for w, e in top.items():
        assert counts[w] >= (0.005 - 0.001) * total and abs(e - counts[w]) <= 0.001 * total
    values = sorted(r["value"] for r in spark.read.parquet(f"{folder}/integer_lines.parquet").selectExpr(
        "explode(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+', 0)) AS t").selectExpr(
        "CASE WHEN t RLIKE '^[+-]?[0-9]+$' THEN try_cast(t AS INT) END AS value").where("value IS NOT NULL").collect())
    n = len(values)
    for r in integers.approx_integer_percentiles(spark, folder).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert any(abs(k - r["p"] * n) <= 0.001 * n + 1 for k in ranks)
    days = spark.read.parquet(f"{folder}/hourly_readings.parquet").selectExpr(
        "day", "btrim(station, concat_ws('', transform(sequence(0, 32), i -> chr(i)))) AS s").where("s IS NOT NULL").distinct().groupBy("day").count()
    exact = {r["day"]: r["count"] for r in days.collect()}
    for r in readings.approx_stations_per_day(spark, folder).collect():
        assert abs(r["stations"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_stream_assign_equals_batch(spark, folder):
    batch = sorted(clustering.kmeans_assign(spark, folder).collect())
    stream = sorted(streams.profile_stream_assign(spark, folder).collect())
    assert batch == stream
