"""Integer k-means over fixed-width profiles.

The rule is Lloyd's algorithm with integer arithmetic and these choices:

- distance is the sum of squared differences over the row's non-blank
  positions (a null element, or a position past the end of the array);
- a row takes the centroid at the smallest non-zero distance, ties to the
  lower cluster id, so a row equal to a centroid joins another cluster; if
  every distance is zero the row takes cluster 0;
- the update of cluster j with n members, element-wise sum S and old
  centroid c is ``S div n`` when some member is at distance zero from c, and
  otherwise ``(S + c) div (n + 1)`` (the old centroid is averaged in as an
  extra member); ``div`` truncates toward zero and an empty cluster keeps c;
- seeding takes the first k rows in a given order (blanks as 0) and, in
  round 1 only, those rows take their own index without a distance test.

Execution. The rows are tagged with a stable row id and written once as a
Parquet table in the run folder, in even parts. Vectors and group numbers are
cached as blocks of many rows: the rounds reread memory, a lost executor rereads its part from the
table, and a resumed run sees the same rows. Each round sends the models to
the tasks, which label their rows as arrays and return sums for each cluster
(``tally.operators.rounds``); no row is shuffled. Grouped runs (one model per
station, per saved run or per k) do the same while the number of groups times
k is under a checked bound. Above it, rows and models are
shuffled; a group with very many rows is split, and each part gets its own
copy of the group's model. Every round's model is written
to a model store, which cuts the lineage between rounds and lets a stopped
run resume from its last saved round.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions.vectors import distance_sql, nearest, quote
from tally.sources.storage import VersionedTable

WIDTH = 24
# Broadcast grouped models only while groups * k stays under this many centroids.
BROADCAST_CENTROIDS = 200_000
# Above that, groups with more rows than this (and than a ten-thousandth of all rows) are dealt to several tasks.
HOT_ROWS = 1_000_000

LiteralModel = list[tuple[int, list[int]]]


def model_literal(model: LiteralModel) -> Column:
    """A model held in Python as an ``array<struct<cluster, centroid>>`` column, ascending cluster."""
    return F.array(
        *[
            F.struct(F.lit(c).cast("int").alias("cluster"), F.array(*[F.lit(int(v)).cast("bigint") for v in vec]).alias("centroid"))
            for c, vec in sorted(model)
        ]
    )


def _distance_columns(features: str, model: LiteralModel | str, width: int, k_max: int) -> list[tuple[Column, Column]]:
    """``(distance, cluster)`` per centroid slot of a literal model or a model column."""
    f = quote(features)
    if isinstance(model, str):
        m = quote(model)
        return [
            (F.expr(distance_sql(f, f"get({m}, {j}).centroid", width)), F.expr(f"get({m}, {j}).cluster"))
            for j in range(k_max)
        ]
    return [(F.expr(distance_sql(f, vec, width)), F.lit(c).cast("int")) for c, vec in model]


def assign(
    df: DataFrame,
    model: LiteralModel | str,
    features: str = "features",
    width: int = WIDTH,
    skip_zero: bool = True,
    k_max: int | None = None,
    cluster_col: str = "cluster",
    distance_col: str = "distance",
) -> DataFrame:
    """Add ``cluster`` and ``distance`` columns: a narrow projection, no shuffle.

    ``model`` is a literal model or the name of an
    ``array<struct<cluster, centroid>>`` column. The rule: the smallest
    non-zero distance (any distance when ``skip_zero`` is off), ties to the
    lower cluster id, ``(0, 0)`` when no centroid qualifies. Each distance is
    computed once in its own projection and the choice is made from those
    columns, which keeps the expression tree small.
    """
    slots = _distance_columns(features, model, width, k_max or 4)
    n = len(slots)
    dist = df.select("*", *[d.alias(f"_d{j}") for j, (d, _) in enumerate(slots)], *[c.alias(f"_c{j}") for j, (_, c) in enumerate(slots)])
    best = nearest([(F.col(f"_d{j}"), F.col(f"_c{j}")) for j in range(n)], skip_zero)
    chosen = dist.select(*df.columns, best.alias("_best"))
    return chosen.select(
        *df.columns,
        F.coalesce(F.col("_best.cluster"), F.lit(0)).cast("int").alias(cluster_col),
        F.coalesce(F.col("_best.distance"), F.lit(0)).cast("bigint").alias(distance_col),
    )


def centroid_of(model: Column, cluster: Column, k_max: int) -> Column:
    """The centroid whose cluster field equals ``cluster`` in a model column, or null."""
    out = F.lit(None).cast("array<bigint>")
    for j in reversed(range(k_max)):
        m = F.get(model, j)
        out = F.when(m["cluster"] == cluster, m["centroid"]).otherwise(out)
    return out


def seed_centroid(features: str, width: int = WIDTH) -> Column:
    """A seed row's vector with blank elements as 0."""
    f = quote(features)
    return F.expr("array(" + ", ".join(f"coalesce(CAST(get({f}, {i}) AS BIGINT), 0L)" for i in range(width)) + ")")


def member_stats(
    labelled: DataFrame, group: Sequence[str], width: int, features: str = "features", moves: bool = False
) -> DataFrame:
    """Per (group, cluster): members, element sums ``s0..`` and whether a member sits on the centroid.

    ``own`` must hold each row's distance to its labelled (old) centroid.
    With ``moves``, ``moved`` counts members whose ``_prev`` label differs.
    """
    f = quote(features)
    aggs = [F.count(F.lit(1)).alias("members"), F.bool_or(F.col("own") == 0).alias("hit")]
    if moves:
        aggs.append(F.count(F.when(F.col("_prev") != F.col("cluster"), 1)).alias("moved"))
    aggs += [F.expr(f"coalesce(sum(CAST(get({f}, {i}) AS BIGINT)), 0L)").alias(f"s{i}") for i in range(width)]
    return labelled.groupBy(*group, "cluster").agg(*aggs)


def updated_model(old: DataFrame, stats: DataFrame, group: Sequence[str], width: int, anchor: bool = True) -> DataFrame:
    """New ``(group, cluster, centroid, members)`` from the old model and member stats.

    Both sides have one row per group and cluster, so the join is small. A
    label absent from the old model is ignored; an empty cluster keeps its
    centroid and has 0 members.
    """
    j = old.join(stats, [*group, "cluster"], "left")
    extra = [F.coalesce("moved", F.lit(0)).cast("bigint").alias("moved")] if "moved" in stats.columns else []
    values = []
    for i in range(width):
        if anchor:
            upd = f"CASE WHEN hit THEN s{i} div members ELSE (s{i} + get(centroid, {i})) div (members + 1) END"
        else:
            upd = f"s{i} div members"
        values.append(f"CAST(CASE WHEN members IS NULL THEN get(centroid, {i}) ELSE {upd} END AS BIGINT)")
    return j.select(
        *group,
        "cluster",
        F.expr("array(" + ", ".join(values) + ")").alias("centroid"),
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        *extra,
    )


def pack(model: DataFrame, group: Sequence[str]) -> DataFrame:
    """One row per group with its ``model`` array, ascending cluster (k structs per group)."""
    return model.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct(F.col("cluster").cast("int").alias("cluster"), F.col("centroid")))).alias("model")
    )


def hot_groups(data: DataFrame, group: Sequence[str]) -> DataFrame:
    """``(group..., _parts)``: groups too large for one task, and over how many to deal them.

    There are at most ten thousand, so the table can be broadcast at any size of the data.
    """
    sizes = data.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    most = F.greatest(F.lit(HOT_ROWS), sizes.agg(F.sum("_n") / 10_000).scalar())
    return sizes.where(F.col("_n") > most).select(*group, F.ceil(F.col("_n") / most).cast("int").alias("_parts"))


def join_models(frame: DataFrame, packed: DataFrame, group: Sequence[str], hot: DataFrame | None) -> DataFrame:
    """Each row (with its ``_row`` id) beside its group's model.

    Without ``hot`` the models are few and are broadcast. With it both sides are shuffled, a hot
    group's rows dealt over its parts.
    """
    if hot is None:
        return frame.join(F.broadcast(packed), list(group))
    parts = F.coalesce("_parts", F.lit(1))

    def salted(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(F.broadcast(hot), list(group), "left").withColumn("_salt", salt).drop("_parts")

    rows = salted(frame, F.pmod(F.xxhash64("_row"), parts).cast("int"))
    models = salted(packed, F.explode(F.sequence(F.lit(0), parts - 1)))
    return rows.join(models, [*group, "_salt"]).drop("_salt")


@dataclass
class KMeansRun:
    """Outcome of a k-means run.

    ``labelled``: the rows with ``cluster`` (labels of the last round, before
    its update) and ``distance``. ``model``: ``(group..., cluster, centroid,
    members)`` after the last update. ``store``: folder holding the model
    saved after each round (round 0 is the seed or starting model).
    """

    labelled: DataFrame
    model: DataFrame
    rounds_run: int
    store: str
    final: LiteralModel | None = None
    group: tuple[str, ...] = field(default_factory=tuple)
    hot: DataFrame | None = None

    def history(self) -> DataFrame:
        """``(round, group..., cluster, centroid, members, moved)`` for rounds 1 and on."""
        store = ModelStore(self.labelled.sparkSession, self.store)
        models = [store.load(r).withColumn("round", F.lit(r)) for r in store.rounds() if r >= 1]
        return reduce(DataFrame.unionByName, models)

    def with_model(self) -> DataFrame:
        """The labelled rows with their group's final model attached."""
        if self.final is not None:
            return self.labelled.withColumn("model", model_literal(self.final))
        return join_models(self.labelled, pack(self.model, self.group), self.group, self.hot)


class ModelStore:
    """The tables of a run, each saved once: its rows, its seeds and the model after each round."""

    def __init__(self, spark, root: str):
        self.root = root.rstrip("/")
        self.table = VersionedTable(spark, self.root)
        self.saved = set(self.table.tags())

    def rounds(self) -> list[int]:
        """Rounds whose model is saved."""
        return sorted(int(tag[6:]) for tag in self.saved if tag.startswith("round="))

    def once(self, tag: str, make) -> DataFrame:
        """The saved table ``tag``; if there is none, ``make()`` is saved as such."""
        if tag in self.saved:
            return self.table.current(tag)
        self.saved.add(tag)
        return self.table.commit(make(), tag, len(self.saved))

    def save(self, r: int, model: DataFrame) -> DataFrame:
        return self.once(f"round={r}", lambda: model)

    def load(self, r: int) -> DataFrame:
        return self.table.current(f"round={r}")


def first_rows(data: DataFrame, keys: Sequence[Column], k: int, group: Sequence[str] = (), k_column: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``keys`` order (per group), numbered 0.. in ``cluster``.

    Per group this is a row-number window whose limit Spark applies before
    the shuffle (a partial window group limit), so a group holding a third of
    all rows sends at most k rows per task. A group with fewer rows than its
    k (``k_column``, else ``k``) is left out. Without groups it is a top-k.
    """
    group = tuple(group)
    if not group:
        # A top-k; the window then numbers only those k rows.
        return data.orderBy(*keys).limit(k).withColumn("cluster", (F.row_number().over(Window.orderBy(*keys)) - 1).cast("int"))
    group_k = F.col(k_column) if k_column else F.lit(k)
    # The limit is inferred only from a filter on the row number itself.
    ranked = data.withColumn("_rn", F.row_number().over(Window.partitionBy(*group).orderBy(*keys)))
    top = ranked.where((F.col("_rn") <= k) & (F.col("_rn") <= group_k)).withColumn(
        "cluster", (F.col("_rn") - 1).cast("int")
    ).drop("_rn")
    full = (
        top.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("_n"), F.first(group_k).alias("_k"))
        .where(F.col("_n") == F.col("_k"))
        .select(*group)
    )
    return top.join(full, list(group), "left_semi")


def _collect_model(model: DataFrame) -> LiteralModel:
    return sorted((int(r["cluster"]), [int(v) for v in r["centroid"]]) for r in model.select("cluster", "centroid").collect())


def kmeans(
    rows: DataFrame,
    store_dir: str,
    *,
    order_by: Sequence[Column] | None = None,
    k: int = 4,
    rounds: int = 30,
    anchor: bool = True,
    group: Sequence[str] = (),
    initial: LiteralModel | DataFrame | None = None,
    stop_when_stable: bool = False,
    track_moves: bool = False,
    features: str = "features",
    width: int = WIDTH,
    k_column: str | None = None,
    spread: tuple[str, Sequence[int]] | None = None,
) -> KMeansRun:
    """Run the integer k-means; see the module docstring for the rule.

    Without ``initial`` the first ``k`` rows by ``order_by`` (per group) seed
    the model and label themselves in round 1; a group with fewer than ``k``
    rows is left out (a single model with fewer rows is an error). With
    ``initial`` (a literal model, or a ``(group..., cluster, centroid)``
    table) every round assigns all rows. If ``store_dir`` already holds saved
    rounds the run resumes after the last of them; if that was the last round wanted,
    the finished run is returned. ``k_column`` names a
    column holding each group's own k (at most ``k``), for running several k
    side by side. ``spread`` names a group column and its values: every row is in all of
    these groups, but is saved and cached once; a value is also its group's k. ``track_moves`` records, per round and cluster, how many
    rows joined the cluster since the previous round.
    """
    group = tuple(group)
    spark = rows.sparkSession
    store = ModelStore(spark, store_dir)
    # The prepared rows are written once into the run folder, in even parts: later steps and
    # a resumed run read the same rows and row ids, and a lost executor
    # rereads its part from that table instead of recomputing the input.
    parts = spark.sparkContext.defaultParallelism
    saved_rows = store.once("rows", lambda: rows.withColumn("_row", F.monotonically_increasing_id()).repartition(parts, "_row"))
    seeds: DataFrame | None = None

    if initial is None:
        if order_by is None:
            raise ValueError("seeding needs an order_by")
        order = [*order_by, F.col("_row")]
        seeds = store.once("seeds", lambda: _spread_seeds(saved_rows, order, k, *spread) if spread else first_rows(saved_rows, order, k, group, k_column))
        seeds = seeds.select(*group, "_row", "cluster", seed_centroid(features, width).alias("centroid"))
        if not group:
            found = seeds.count()
            if found < k:
                raise ValueError(f"k-means needs at least {k} rows, got {found}")
        start = seeds.select(*group, "cluster", "centroid")
    elif isinstance(initial, DataFrame):
        start = initial.select(*group, F.col("cluster").cast("int"), F.col("centroid").cast("array<bigint>"))
    else:
        start = spark.createDataFrame([(int(c), [int(v) for v in vec]) for c, vec in initial], "cluster int, centroid array<bigint>")

    saved = store.rounds()
    if saved:
        done = saved[-1]
        model = store.load(done)
    else:
        done = 0
        model = store.save(0, start.withColumn("members", F.lit(None).cast("bigint")).withColumn("moved", F.lit(None).cast("bigint")))

    few = True
    if group:
        sizes = model.groupBy(*group).count().agg(F.count(F.lit(1)), F.max("count")).first()
        k = max(k, int(sizes[1] or k))
        few = bool(spread) or int(sizes[0]) * k <= BROADCAST_CENTROIDS
    hot = None if few else store.once("hot", lambda: hot_groups(saved_rows, group))
    if few:
        steps = _FewModels(saved_rows, model, seeds, group, features, width, spread)
    else:
        steps = _ManyModels(saved_rows, model, seeds, group, features, width, k, hot)

    # A resumed run also needs the models of the two rounds before the first new one.
    models = {done: model} | {r: store.load(r) for r in saved if done - 2 <= r < done}
    literal = _collect_model(model) if (stop_when_stable and not group) else None
    r = done
    for r in range(done + 1, rounds + 1):
        moves = track_moves and r >= 2 and (r - 2) in models
        stats = steps.stats(r, models, moves)
        new = updated_model(models[r - 1].select(*group, "cluster", "centroid"), stats, group, width, anchor)
        if not moves:
            new = new.withColumn("moved", F.lit(None).cast("bigint"))
        models[r] = store.save(r, new)
        if stop_when_stable and not group:
            new_literal = _collect_model(models[r])
            stable = new_literal == literal
            literal = new_literal
            if r >= 2 and stable:
                break

    rounds_run = r
    if rounds_run - 1 not in models:
        raise ValueError("a run needs at least one round")
    final_labels = steps.labelled(rounds_run, models)
    steps.close()
    final = _collect_model(models[rounds_run]) if not group else None
    return KMeansRun(final_labels, models[rounds_run], rounds_run, store.root, final, group, hot)


def _spread_seeds(rows: DataFrame, order: Sequence[Column], k: int, name: str, sizes: Sequence[int]) -> DataFrame:
    """Seeds of groups that all hold every row: the first rows, as many as the group's value says."""
    top = first_rows(rows, order, k).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
    each = top.withColumn(name, F.explode(F.array(*[F.lit(v) for v in sizes])))
    return each.where((F.col("cluster") < F.col(name)) & (F.col("_n") >= F.col(name))).drop("_n")


class _FewModels:
    """Rounds whose models fit into every task: rows stay where they are and go through as arrays."""

    def __init__(self, rows, model, seeds, group, features, width, spread):
        from tally.operators.rounds import BLOCK_SCHEMA, packing

        spark = rows.sparkSession
        self.group, self.width, self.spread = group, width, spread
        self.columns = [c for c in rows.columns if c != "_row"]
        keys = [tuple(r) for r in model.select(*group).distinct().collect()] if group else [()]
        self.numbers = {key: i for i, key in enumerate(keys)}
        self.arrays: dict[int, object] = {}
        self.numbered = None
        if group:
            schema = T.StructType([*model.select(*group).schema.fields, T.StructField("_group", T.IntegerType())])
            self.numbered = F.broadcast(spark.createDataFrame([(*key, i) for key, i in self.numbers.items()], schema))
        if group and not spread:
            rows = rows.join(self.numbered, list(group))
        else:
            rows = rows.withColumn("_group", F.lit(0))
        if seeds is None:
            rows = rows.withColumn("_seed", F.lit(None).cast("int"))
        else:
            own = seeds.select("_row", F.col("cluster").alias("_seed")).distinct()
            rows = rows.join(F.broadcast(own), "_row", "left")
        self.rows = rows.withColumn("_values", F.col(features).cast("array<bigint>"))
        # Rows of a group stand together, so that a block has few sums.
        values = self.rows.select("_values", "_group", "_seed").sortWithinPartitions("_group")
        self.cached = values.mapInArrow(packing(width), BLOCK_SCHEMA).persist()

    def _arrays(self, r: int, models: dict[int, DataFrame]):
        from tally.operators.rounds import Models

        if r not in self.arrays:
            found = models[r].select("cluster", "centroid", *self.group).collect()
            centroids = [(self.numbers[tuple(c[2:])], c[0], c[1]) for c in found]
            self.arrays = {q: m for q, m in self.arrays.items() if q >= r - 1} | {r: Models(centroids, len(self.numbers), self.width)}
        return self.arrays[r]

    def stats(self, r: int, models: dict[int, DataFrame], moves: bool) -> DataFrame:
        """Member statistics of round ``r``, as :func:`member_stats` gives them."""
        from tally.operators.rounds import summing

        before = self._arrays(r - 2, models) if moves else None
        groups = list(self.numbers.values()) if self.spread else None
        sums = [f"s{i}" for i in range(self.width)]
        schema = "_group int, cluster int, members long, hit boolean, moved long, " + ", ".join(f"{s} long" for s in sums)
        parts = self.cached.mapInArrow(summing(self._arrays(r - 1, models), before, r, self.width, groups), schema)
        added = ["members", *(["moved"] if moves else []), *sums]
        stats = parts.groupBy("_group", "cluster").agg(F.bool_or("hit").alias("hit"), *[F.sum(c).alias(c) for c in added])
        return stats.join(self.numbered, "_group").drop("_group") if self.group else stats.drop("_group")

    def labelled(self, r: int, models: dict[int, DataFrame]) -> DataFrame:
        """The rows with their labels of round ``r``."""
        from tally.operators.rounds import labelling

        groups = {i: key[0] for key, i in self.numbers.items()} if self.spread else None
        kept = self.rows.select(*self.columns).schema.fields
        added = [*([self.spread[0]] if self.spread else []), "cluster"]
        schema = T.StructType([*kept, *[T.StructField(c, T.IntegerType()) for c in added], T.StructField("distance", T.LongType())])
        return self.rows.mapInArrow(labelling(self._arrays(r - 1, models), r, self.width, self.columns, groups), schema)

    def close(self) -> None:
        self.cached.unpersist()


class _ManyModels:
    """Rounds with more models than a task should hold: rows and models are shuffled together."""

    def __init__(self, rows, model, seeds, group, features, width, k, hot):
        self.cached = rows.persist()
        # Only groups that have a model are clustered.
        self.data = self.cached.join(model.select(*group).distinct(), list(group), "left_semi")
        self.forced = None if seeds is None else seeds.select("_row", F.col("cluster").alias("_forced"))
        self.group, self.features, self.width, self.k, self.hot = group, features, width, k, hot

    def _labels(self, frame: DataFrame, r: int, model: DataFrame, cluster_col: str, own_col: str) -> DataFrame:
        """Round r's labels (against the model saved after round r - 1) and own distances."""
        packed = pack(model, self.group).withColumnRenamed("model", "_model")
        out = assign(join_models(frame, packed, self.group, self.hot), "_model", self.features, self.width, k_max=self.k,
                     cluster_col=cluster_col, distance_col=own_col).drop("_model")
        if r == 1 and self.forced is not None:
            # A seed row is at distance zero from its own seed on its non-blank positions.
            out = (
                out.join(self.forced, "_row", "left")
                .withColumn(cluster_col, F.coalesce(F.col("_forced"), F.col(cluster_col)))
                .withColumn(own_col, F.when(F.col("_forced").isNotNull(), F.lit(0).cast("bigint")).otherwise(F.col(own_col)))
                .drop("_forced")
            )
        return out

    def stats(self, r: int, models: dict[int, DataFrame], moves: bool) -> DataFrame:
        labelled = self._labels(self.data, r, models[r - 1], "cluster", "own")
        if moves:
            # Previous labels come from the same rows in the same projection: no row moves.
            labelled = self._labels(labelled, r - 1, models[r - 2], "_prev", "_prev_d").drop("_prev_d")
        return member_stats(labelled, self.group, self.width, self.features, moves)

    def labelled(self, r: int, models: dict[int, DataFrame]) -> DataFrame:
        return self._labels(self.data, r, models[r - 1], "cluster", "distance")

    def close(self) -> None:
        self.cached.unpersist()  # later reads of the labels take the saved rows


def update_centroids(
    labelled: DataFrame, model: DataFrame, group: Sequence[str] = (), width: int = WIDTH, anchor: bool = True, features: str = "features"
) -> DataFrame:
    """One update step: ``(group..., cluster, centroid, members)`` from labelled rows.

    ``labelled`` carries ``cluster`` and ``distance`` from :func:`assign`
    against ``model`` (``(group..., cluster, centroid)``); with ``anchor``
    off the result is the plain truncated mean.
    """
    stats = member_stats(labelled.withColumn("own", F.col("distance")), group, width, features)
    return updated_model(model.select(*group, "cluster", "centroid"), stats, group, width, anchor)


def resume_kmeans(
    rows: DataFrame, model: LiteralModel | DataFrame, store_dir: str, rounds: int = 30, **options
) -> KMeansRun:
    """Continue clustering from saved centroids: every round assigns all rows, then updates."""
    return kmeans(rows, store_dir, initial=model, rounds=rounds, **options)
