"""Clustering jobs over ``day_profiles``, ``centroid_sets`` and ``clustered_days``.

Seeds are the first k profiles by day descending, then profile id. Saved
models come from ``centroid_sets`` (a run's highest saved round) or from the
model stored on ``clustered_days`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.vectors import squared_distance
from tally.operators import clustering as km
from tally.operators.readings import latest_version, to_profiles
from tally.operators.reports import report, report_rows, station_shares
from tally.plans.readings import LATEST_SQL, hour_values_sql
from tally.sources.outputs import RunFolder
from tally.sources.storage import fresh_dir, materialize
from tally.sources.tables import load
from tally.sources.text import profile_line, read_profiles, write_clustered, write_lines, write_profiles

PROFILES = "day_profiles"
CENTROIDS = "centroid_sets"
CLUSTERED = "clustered_days"
SAVED_RUN = "valley-2021"


def seed_order() -> list:
    """Seeding order: day descending (text order), then profile id."""
    return [F.desc("day"), F.asc("profile_id")]


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, PROFILES)


def saved_model(spark: SparkSession, folder: str, run_name: str = SAVED_RUN) -> km.LiteralModel:
    """The centroids of ``run_name`` (exact match) at its highest saved round, copies collapsed."""
    runs = load(spark, folder, CENTROIDS).where(F.col("run_name") == run_name)
    last = runs.agg(F.max("round")).first()[0]
    if last is None:
        raise ValueError(f"no saved centroids for run {run_name!r}")
    rows = runs.where(F.col("round") == last).select("cluster", "centroid").distinct().collect()
    return sorted((int(r["cluster"]), [int(v) for v in r["centroid"]]) for r in rows)


# DuckDB form of the assignment against the saved model, shared by several checks.
def _saved_model_sql(run: str = SAVED_RUN) -> str:
    return f"""
SELECT DISTINCT cluster, centroid FROM centroid_sets
WHERE run_name = '{run}' AND round = (SELECT max(round) FROM centroid_sets WHERE run_name = '{run}')
"""


def _distances_sql(rows: str, model: str, width: int = 24) -> str:
    terms = " + ".join(
        f"coalesce((r.features[{i + 1}]::BIGINT - m.centroid[{i + 1}]) * (r.features[{i + 1}]::BIGINT - m.centroid[{i + 1}]), 0)"
        for i in range(width)
    )
    return f"SELECT r.*, m.cluster AS k, ({terms})::BIGINT AS d FROM ({rows}) r, ({model}) m"


def _assign_sql(skip_zero: bool) -> str:
    rows = "SELECT row_number() OVER () AS rid, profile_id, features FROM day_profiles"
    cond = "d <> 0" if skip_zero else "TRUE"
    return f"""
WITH d AS ({_distances_sql(rows, _saved_model_sql())}),
best AS (SELECT rid, arg_min(k, (d, k)) FILTER (WHERE {cond}) AS k, min(d) FILTER (WHERE {cond}) AS d FROM d GROUP BY rid)
SELECT r.profile_id, coalesce(b.k, 0)::INTEGER AS cluster, coalesce(b.d, 0)::BIGINT AS distance
FROM ({rows}) r JOIN best b USING (rid)
"""


KMEANS_ASSIGN_SQL = _assign_sql(True)


DAY_LABELS_SQL = f"""
WITH p AS (
  SELECT station, day, reading_id, {hour_values_sql('cells')} AS features FROM ({LATEST_SQL}) WHERE measure = 'PM2.5'
), d AS ({_distances_sql("SELECT * FROM p", _saved_model_sql())})
SELECT station, day, reading_id, coalesce(arg_min(k, (d, k)) FILTER (WHERE d <> 0), 0)::INTEGER AS cluster,
       coalesce(min(d) FILTER (WHERE d <> 0), 0)::BIGINT AS distance
FROM d GROUP BY station, day, reading_id
"""


def kmeans_assign(spark: SparkSession, folder: str, run_name: str = SAVED_RUN) -> DataFrame:
    """Label every profile with its nearest non-identical saved centroid."""
    model = saved_model(spark, folder, run_name)
    return km.assign(_profiles(spark, folder), model).select("profile_id", "cluster", "distance")


KMEANS_ASSIGN_PLAIN_SQL = _assign_sql(False)


def kmeans_assign_plain(spark: SparkSession, folder: str, run_name: str = SAVED_RUN) -> DataFrame:
    """Label every profile with its nearest saved centroid, zero distance allowed."""
    model = saved_model(spark, folder, run_name)
    return km.assign(_profiles(spark, folder), model, skip_zero=False).select("profile_id", "cluster", "distance")


def kmeans_one_round(spark: SparkSession, folder: str, run_name: str = SAVED_RUN) -> DataFrame:
    """One assignment and one anchored update of all profiles against the saved model."""
    model = saved_model(spark, folder, run_name)
    run = km.kmeans(_profiles(spark, folder), fresh_dir(spark, "kmeans_one_round"), initial=model, rounds=1)
    return run.model.select("cluster", "members", "centroid")


KMEANS_SEED_MODEL_SQL = """
SELECT (row_number() OVER (ORDER BY day DESC, profile_id) - 1)::INTEGER AS cluster, profile_id,
       list_transform(range(24), lambda i: coalesce(features[i + 1], 0)::BIGINT) AS centroid
FROM day_profiles ORDER BY day DESC, profile_id LIMIT 4
"""


def kmeans_seed_model(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """The first k profiles by day descending, then id, as centroids 0..k-1."""
    top = _profiles(spark, folder).orderBy(*seed_order()).limit(k)
    # The window sees only the k rows of the bounded top-k.
    return top.select(
        (F.row_number().over(Window.orderBy(*seed_order())) - 1).cast("int").alias("cluster"),
        "profile_id",
        km.seed_centroid("features").alias("centroid"),
    )


def _profile_kmeans(spark: SparkSession, folder: str, anchor: bool, label: str, out: str | None) -> DataFrame:
    run_folder = RunFolder(spark, out or fresh_dir(spark, label), f"{label} of {folder}")

    def labelled() -> DataFrame:
        run = km.kmeans(_profiles(spark, folder), f"{run_folder.root}/models", order_by=seed_order(), k=4, rounds=30, anchor=anchor)
        return run.with_model().select("profile_id", "day", "features", "cluster", "model")

    rows = run_folder.table("labelled", labelled)
    run_folder.once("clustered", lambda path: write_clustered(rows, path))
    return rows.select("profile_id", "cluster", "model")


def profile_kmeans(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Four clusters of all profiles after 30 rounds; labelled rows saved with the model.

    A run that stopped at any point goes on if it gets the same ``out``; a finished one returns
    what it has saved.
    """
    return _profile_kmeans(spark, folder, True, "profile_kmeans", out)


def profile_kmeans_plain_mean(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The same run with the plain truncated-mean update."""
    return _profile_kmeans(spark, folder, False, "profile_kmeans_plain_mean", out)


def profile_cluster_share_by_station(spark: SparkSession, folder: str, k: int = 4, rounds: int = 30) -> DataFrame:
    """What share of each station's days falls into each cluster, all stations clustered together."""
    run = km.kmeans(_profiles(spark, folder), fresh_dir(spark, "cluster_shares"), order_by=seed_order(), k=k, rounds=rounds)
    return station_shares(run.labelled, k)


def kmeans_resume(spark: SparkSession, folder: str, run_name: str = SAVED_RUN, rounds: int = 30) -> DataFrame:
    """Continue clustering all profiles from a saved model for more rounds."""
    model = saved_model(spark, folder, run_name)
    run = km.kmeans(_profiles(spark, folder), fresh_dir(spark, "kmeans_resume"), initial=model, rounds=rounds)
    return run.with_model().select("profile_id", "cluster", "model")


def kmeans_until_stable(spark: SparkSession, folder: str, max_rounds: int = 30) -> DataFrame:
    """Stop after the first round from 2 on whose update changes no centroid."""
    run = km.kmeans(
        _profiles(spark, folder), fresh_dir(spark, "kmeans_until_stable"), order_by=seed_order(), rounds=max_rounds, stop_when_stable=True
    )
    return run.model.select("cluster", "centroid", F.lit(run.rounds_run).cast("int").alias("rounds_run"))


def kmeans_round_history(spark: SparkSession, folder: str, rounds: int = 30) -> DataFrame:
    """Centroids, members and label moves per round and cluster."""
    run = km.kmeans(
        _profiles(spark, folder), fresh_dir(spark, "kmeans_round_history"), order_by=seed_order(), rounds=rounds, track_moves=True
    )
    return run.history().select(F.col("round").cast("int"), "cluster", "centroid", "members", "moved")


def kmeans_k_sweep(spark: SparkSession, folder: str, ks: tuple[int, ...] = tuple(range(2, 9)), rounds: int = 30) -> DataFrame:
    """Final cost and empty clusters for each k, all k run side by side.

    Each k is one group of a grouped run, so one job per round serves every k. The rows are
    saved and cached once, whatever the number of ks.
    """
    run = km.kmeans(
        _profiles(spark, folder),
        fresh_dir(spark, "kmeans_k_sweep"),
        order_by=seed_order(),
        k=max(ks),
        rounds=rounds,
        group=("k",),
        k_column="k",
        spread=("k", ks),
    )
    final = run.model.select("k", "cluster", "centroid", "members")
    labelled = run.labelled.select("k", "cluster", "features")
    # The final models hold sum(ks) centroids, a bound set by the parameter.
    cost = labelled.join(F.broadcast(final.select("k", "cluster", "centroid")), ["k", "cluster"]).select(
        "k", squared_distance("features", "centroid", km.WIDTH).alias("d")
    )
    costs = cost.groupBy("k").agg(F.sum("d").cast("bigint").alias("cost"))
    empty = final.groupBy("k").agg(F.count(F.when(F.col("members") == 0, 1)).cast("int").alias("empty"))
    return costs.join(empty, "k").select(F.col("k").cast("int"), "cost", "empty")


def kmeans_per_station(spark: SparkSession, folder: str, k: int = 4, rounds: int = 30) -> DataFrame:
    """One k-means per station, all stations run together, one job per round."""
    run = km.kmeans(
        _profiles(spark, folder), fresh_dir(spark, "kmeans_per_station"), order_by=seed_order(), k=k, rounds=rounds, group=("station",)
    )
    return run.with_model().select("station", "profile_id", "cluster", "model")


def _clustered(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, CLUSTERED)


def kmeans_resume_from_clustered(spark: SparkSession, folder: str, rounds: int = 30) -> DataFrame:
    """Continue every saved run for more rounds from the model stored on its rows."""
    rows = _clustered(spark, folder)
    start = (
        rows.groupBy("run_id")
        .agg(F.min("model").alias("model"))
        .select("run_id", F.explode("model").alias("m"))
        .select("run_id", F.col("m.cluster").alias("cluster"), F.col("m.centroid").alias("centroid"))
        .distinct()
    )
    run = km.kmeans(
        rows.drop("model").withColumnRenamed("cluster", "saved"),
        fresh_dir(spark, "kmeans_resume_from_clustered"),
        group=("run_id",),
        initial=start,
        rounds=rounds,
    )
    return run.with_model().select("record_id", "run_id", "cluster", "model")


PROFILE_TEXT_LINES_SQL = """
SELECT profile_id, profile_id::VARCHAR || ',' ||
       list_aggregate(list_transform(features, lambda v: coalesce(v::VARCHAR, '') || ','), 'string_agg', '') AS line
FROM day_profiles
"""


def profile_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles in the clustering input text layout."""
    p = _profiles(spark, folder)
    return p.select("profile_id", profile_line(F.col("profile_id"), F.col("features")).alias("line"))


PROFILE_TEXT_RELOAD_SQL = "SELECT profile_id::VARCHAR AS id, features FROM day_profiles"


def profile_text_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Write profiles as clustering text, read them back as typed profiles."""
    out = fresh_dir(spark, "profile_text")
    write_profiles(_profiles(spark, folder), out)
    return read_profiles(spark, out)


PROFILE_VALIDATION_SQL = """
WITH p AS (SELECT DISTINCT profile_id, station, day, features FROM day_profiles),
rep AS (SELECT station, day FROM p GROUP BY station, day HAVING count(DISTINCT profile_id) > 1),
i AS (
  SELECT profile_id, station, day, 'short' AS issue FROM p WHERE len(features) < 24
  UNION ALL SELECT profile_id, station, day, 'wide' FROM p WHERE len(features) > 24
  UNION ALL SELECT profile_id, station, day, 'blank_hour' FROM p WHERE list_contains(list_transform(features, lambda v: v IS NULL), true)
  UNION ALL SELECT profile_id, station, day, 'negative' FROM p WHERE list_min(features) < 0
  UNION ALL SELECT p.profile_id, p.station, p.day, 'repeated_day' FROM p JOIN rep USING (station, day)
)
SELECT DISTINCT * FROM i
"""


def profile_validation(spark: SparkSession, folder: str, width: int = km.WIDTH) -> DataFrame:
    """Flag short, wide, blank-hour, negative and repeated-day profiles into a quarantine table."""
    p = _profiles(spark, folder).dropDuplicates()
    ids_per_day = p.groupBy("station", "day").agg(F.countDistinct("profile_id").alias("_ids"))
    flagged = p.join(ids_per_day, ["station", "day"])
    issues = F.array(
        F.when(F.size("features") < width, F.lit("short")),
        F.when(F.size("features") > width, F.lit("wide")),
        F.when(F.exists("features", lambda v: v.isNull()), F.lit("blank_hour")),
        F.when(F.exists("features", lambda v: v < 0), F.lit("negative")),
        F.when(F.col("_ids") > 1, F.lit("repeated_day")),
    )
    out = flagged.select("profile_id", "station", "day", F.explode(F.array_compact(issues)).alias("issue")).distinct()
    return materialize(out, fresh_dir(spark, "profile_quarantine"))


def kmeans_standard_profiles(spark: SparkSession, folder: str, k: int = 4, seed: int = 1, tol: float = 1e-4) -> DataFrame:
    """Textbook k-means (k-means|| seeding, real centroids, tolerance) for comparison.

    Blank hours are read as 0 and profiles are padded or cut to 24 values.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    p = _profiles(spark, folder)
    vec = p.select("profile_id", array_to_vector(km.seed_centroid("features").cast("array<double>")).alias("v"))
    model = KMeans(k=k, seed=seed, tol=tol, maxIter=30, featuresCol="v", predictionCol="cluster").fit(vec)
    return model.transform(vec).select("profile_id", F.col("cluster").cast("int"))


def readings_to_cluster_report(
    spark: SparkSession, folder: str, station: str = "Veldor", measure: str = "PM2.5", rounds: int = 30
) -> DataFrame:
    """End to end: resolve readings, one station's PM2.5 profiles, cluster, report.

    Returns the report rows ``(cluster, day, features, position)``, also
    written as report text lines.
    """
    out = fresh_dir(spark, "readings_to_cluster_report")
    readings = load(spark, folder, "hourly_readings")
    latest = latest_version(readings, measure).where(F.col("station") == station)
    profiles = materialize(to_profiles(latest).select("reading_id", "day", "features"), f"{out}/profiles")
    run = km.kmeans(
        profiles, f"{out}/models", order_by=(F.desc("day"), F.asc("reading_id")), rounds=rounds
    )
    labelled = run.labelled.select(F.lit(0).cast("bigint").alias("run_id"), "cluster", "day", "features")
    rep = report(labelled, f"{out}/report", lambda rows: write_lines(rows, report_rows(rows), f"{out}/text"))
    return rep.select("cluster", "day", "features", "position")
