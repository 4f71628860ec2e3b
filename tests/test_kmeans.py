"""The k-means operators against hand-derived cases and a brute-force version."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tally.functions.vectors import squared_distance
from tally.operators import clustering as km
from tally.operators.rounds import BLOCK_SCHEMA, Models, packing, summing
from tally.sources.storage import fresh_dir
from tests import kmeans_brute_force as ref

SCHEMA = "id string, features array<int>"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_assign_rules(spark):
    model = [(0, [0, 0]), (1, [10, 10]), (2, [20, 20]), (3, [30, 30])]
    df = frame(spark, [("a", [5, 5]), ("b", [10, 10]), ("c", [None, 19]), ("d", [None, None])])
    got = {r["id"]: (r["cluster"], r["distance"]) for r in km.assign(df, model, width=2).collect()}
    assert got == {"a": (0, 50), "b": (0, 200), "c": (2, 1), "d": (0, 0)}
    plain = {r["id"]: r["cluster"] for r in km.assign(df, model, width=2, skip_zero=False).collect()}
    assert plain["b"] == 1


@pytest.mark.parametrize(
    "members,anchor,expected,count",
    [
        ([[14, 14], [13, 13]], True, [12, 12], 2),
        ([[14, 14], [13, 13]], False, [13, 13], 2),
        ([[10, 10], [14, 14]], True, [12, 12], 2),
        ([[None, 10], [14, 14]], True, [7, 12], 2),
        ([], True, [10, 10], 0),
    ],
)
def test_update_rules(spark, members, anchor, expected, count):
    old = spark.createDataFrame([(1, [10, 10])], "cluster int, centroid array<bigint>")
    rows = spark.createDataFrame([(1, m) for m in members] or [(2, [0, 0])], "cluster int, features array<int>")
    labelled = rows.withColumn("own", squared_distance("features", [10, 10], 2))
    stats = km.member_stats(labelled, (), 2)
    new = km.updated_model(old, stats, (), 2, anchor).collect()[0]
    assert list(new["centroid"]) == expected
    assert new["members"] == count


TWO_ROUNDS = [("a", [0, 0]), ("b", [10, 10]), ("c", [20, 20]), ("d", [30, 30]), ("e", [5, 5]), ("f", [10, 10]), ("g", [29, 32])]


def test_two_rounds_and_resume(spark):
    df = frame(spark, TWO_ROUNDS)
    one = km.kmeans(df, fresh_dir(spark, "t1"), order_by=[F.col("id")], rounds=1, width=2)
    assert one.final == [(0, [5, 5]), (1, [10, 10]), (2, [20, 20]), (3, [29, 31])]
    assert [r["cluster"] for r in one.labelled.orderBy("id").collect()] == [0, 1, 2, 3, 0, 0, 3]
    two = km.kmeans(df, fresh_dir(spark, "t2"), order_by=[F.col("id")], rounds=2, width=2)
    assert two.final == [(0, [6, 6]), (1, [11, 11]), (2, [20, 20]), (3, [29, 31])]
    assert [r["cluster"] for r in two.labelled.orderBy("id").collect()] == [0, 0, 1, 3, 1, 0, 3]
    resumed = km.kmeans(df, fresh_dir(spark, "t3"), initial=one.final, rounds=1, width=2)
    assert resumed.final == two.final


def test_resume_from_store(spark):
    df = frame(spark, TWO_ROUNDS)
    store = fresh_dir(spark, "t-store")
    km.kmeans(df, store, order_by=[F.col("id")], rounds=1, width=2)
    # The same store continues after its last saved round.
    cont = km.kmeans(df, store, order_by=[F.col("id")], rounds=2, width=2)
    assert cont.final == [(0, [6, 6]), (1, [11, 11]), (2, [20, 20]), (3, [29, 31])]


def test_matches_brute_force_on_profiles(spark, sf001):
    profiles = spark.read.parquet(f"{sf001}/day_profiles.parquet")
    rows = profiles.orderBy(F.desc("day"), "profile_id").collect()
    vecs = [list(r["features"]) for r in rows]
    labels, model, _ = ref.run(vecs, seeds=[0, 1, 2, 3], rounds=30)
    run = km.kmeans(profiles, fresh_dir(spark, "bf"), order_by=[F.desc("day"), F.asc("profile_id")], rounds=30)
    assert run.final == model
    got = sorted((r["profile_id"], r["cluster"]) for r in run.labelled.collect())
    want = sorted((r["profile_id"], lab) for r, lab in zip(rows, labels))
    assert got == want


def test_grouped_equals_separate_runs(spark):
    rows = [("s1", f"d{i}", [i * 3 % 17, i * 7 % 23]) for i in range(12)] + [("s2", f"d{i}", [i % 5, 40 - i]) for i in range(9)]
    df = spark.createDataFrame(rows, "station string, id string, features array<int>")
    grouped = km.kmeans(df, fresh_dir(spark, "g"), order_by=[F.col("id")], rounds=5, width=2, group=("station",))
    got = {(r["station"], r["cluster"]): list(r["centroid"]) for r in grouped.model.collect()}
    for st in ("s1", "s2"):
        alone = km.kmeans(df.where(F.col("station") == st), fresh_dir(spark, "a"), order_by=[F.col("id")], rounds=5, width=2)
        for c, vec in alone.final:
            assert got[(st, c)] == vec


def test_fewer_rows_than_k_is_an_error(spark):
    with pytest.raises(ValueError):
        km.kmeans(frame(spark, TWO_ROUNDS[:3]), fresh_dir(spark, f"few-{uuid.uuid4().hex}"), order_by=[F.col("id")], width=2)


def test_update_centroids_and_resume_entry_points(spark):
    df = frame(spark, TWO_ROUNDS)
    model = spark.createDataFrame([(0, [0, 0]), (1, [10, 10]), (2, [20, 20]), (3, [30, 30])], "cluster int, centroid array<bigint>")
    labelled = km.assign(df, [(0, [0, 0]), (1, [10, 10]), (2, [20, 20]), (3, [30, 30])], width=2)
    new = {r["cluster"]: list(r["centroid"]) for r in km.update_centroids(labelled, model, width=2).collect()}
    brute = ref.update([list(v) for _, v in TWO_ROUNDS], [r["cluster"] for r in labelled.collect()],
                       [(0, [0, 0]), (1, [10, 10]), (2, [20, 20]), (3, [30, 30])], width=2)
    assert new == dict(brute)
    one = km.kmeans(df, fresh_dir(spark, "r1"), order_by=[F.col("id")], rounds=1, width=2)
    assert km.resume_kmeans(df, one.final, fresh_dir(spark, "r2"), rounds=1, width=2).final == [(0, [6, 6]), (1, [11, 11]), (2, [20, 20]), (3, [29, 31])]


def test_failed_attempt_does_not_block_resume(spark):
    from tally.sources.storage import materialize

    df = frame(spark, TWO_ROUNDS)
    store = fresh_dir(spark, "t-crash")
    km.kmeans(df, store, order_by=[F.col("id")], rounds=1, width=2)
    # A write that died before committing leaves only an attempt folder behind.
    materialize(spark.createDataFrame([(9, [0, 0])], "cluster int, centroid array<bigint>"), f"{store}/data/dead")
    cont = km.kmeans(df, store, order_by=[F.col("id")], rounds=2, width=2)
    assert cont.final == [(0, [6, 6]), (1, [11, 11]), (2, [20, 20]), (3, [29, 31])]
    assert cont.history().select("round").distinct().count() == 2


@pytest.mark.parametrize("stopped", [1, 2, 3])
def test_a_stopped_run_ends_like_an_unbroken_one(spark, stopped):
    df = frame(spark, TWO_ROUNDS)
    options = {"order_by": [F.col("id")], "width": 2, "track_moves": True}
    full = km.kmeans(df, fresh_dir(spark, "full"), rounds=3, **options)
    folder = fresh_dir(spark, "stopped")
    km.kmeans(df, folder, rounds=stopped, **options)
    resumed = km.kmeans(df, folder, rounds=3, **options)
    assert resumed.final == full.final
    columns = ["cluster", "members", "moved"]
    assert resumed.model.select(columns).orderBy("cluster").collect() == full.model.select(columns).orderBy("cluster").collect()
    assert resumed.labelled.select("id", "cluster").orderBy("id").collect() == full.labelled.select("id", "cluster").orderBy("id").collect()


def test_a_hot_group_is_dealt_to_several_tasks(spark, monkeypatch):
    rows = [("hot" if i % 10 else f"s{i % 4}", f"d{i:04}", [(i * 7919 + h * i) % 90 for h in range(24)]) for i in range(400)]
    data = spark.createDataFrame(rows, "station string, day string, features array<int>")

    def result():
        run = km.kmeans(data, fresh_dir(spark, "hot"), order_by=[F.col("day")], rounds=3, group=("station",))
        return run, sorted((r.station, r.day, r.cluster, str(r.model)) for r in run.with_model().collect())

    _, expected = result()
    monkeypatch.setattr(km, "BROADCAST_CENTROIDS", 0)
    monkeypatch.setattr(km, "HOT_ROWS", 60)
    run, found = result()
    assert found == expected
    assert [(r.station, r["_parts"]) for r in run.hot.collect()] == [("hot", 6)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # Small partitions would be merged, and hide how rows are dealt.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = run.with_model().where("station = 'hot'").groupBy(F.spark_partition_id()).count().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert tasks > 1


def test_rows_of_one_file_are_dealt_to_several_tasks(spark):
    store = fresh_dir(spark, "dealt")
    km.kmeans(frame(spark, TWO_ROUNDS * 9).coalesce(1), store, order_by=[F.col("id")], rounds=1, width=2)
    rows = km.ModelStore(spark, store).once("rows", None)
    assert len(rows.inputFiles()) > 1


def test_a_sweep_equals_separate_runs(spark):
    # Made-up rows with blanks, short and long vectors and large values.
    odd = [("h", [None, 7]), ("i", [3]), ("j", [1 << 30, 4, 9]), ("k", None), ("l", [])]
    df = frame(spark, TWO_ROUNDS + odd)
    options = {"order_by": [F.col("id")], "rounds": 4, "width": 2}
    sweep = km.kmeans(df, fresh_dir(spark, "sweep"), k=20, group=("k",), k_column="k", spread=("k", (2, 3, 20)), **options)
    labels = {(r["k"], r["id"]): r["cluster"] for r in sweep.labelled.select("k", "id", "cluster").collect()}
    assert {k for k, _ in labels} == {2, 3}  # there are too few rows for 20 clusters
    for k in (2, 3):
        alone = km.kmeans(df, fresh_dir(spark, "alone"), k=k, **options)
        assert {r["id"]: r["cluster"] for r in alone.labelled.collect()} == {i: c for (n, i), c in labels.items() if n == k}
        assert sorted((r["cluster"], r["centroid"]) for r in sweep.model.where(F.col("k") == k).collect()) == alone.final


def test_rounds_read_blocks_of_rows(spark):
    """Rounds go through whole arrays: 3,000 made-up rows are a few blocks, and their sums are exact."""
    rows = [(i % 2, [i % 50, None if i % 7 == 0 else i % 11], None) for i in range(3000)]
    data = spark.createDataFrame(rows, "_group int, _values array<bigint>, _seed int").coalesce(1).sortWithinPartitions("_group")
    blocks = data.mapInArrow(packing(2), BLOCK_SCHEMA)
    assert blocks.count() == 1
    centroids = [(0, 0, [5, 5]), (0, 1, [40, 2]), (1, 0, [9, None]), (1, 1, [30, 8])]
    schema = "_group int, cluster int, members long, hit boolean, moved long, s0 long, s1 long"
    found = blocks.mapInArrow(summing(Models(centroids, 2, 2), None, 3, 2, None), schema).collect()
    expected: dict = {}
    for group, values, _ in rows:
        apart = []
        for g, cluster, c in centroids:
            d = sum((x - y) ** 2 for x, y in zip(values, c) if x is not None and y is not None)
            if g == group and d:
                apart.append((d, cluster))
        cluster = min(apart)[1] if apart else 0
        old = expected.get((group, cluster), (0, 0, 0))
        expected[group, cluster] = tuple(a + (b or 0) for a, b in zip(old, (1, *values)))
    assert {(f._group, f.cluster): (f.members, f.s0, f.s1) for f in found} == expected
