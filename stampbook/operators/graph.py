"""Connectivity between nodes that share links, such as users who share a card.

The input is *memberships*: distinct rows of a bigint ``node`` and a string ``link``. Memberships are never
self-joined into node pairs, so a link with millions of members costs one row per member. Every iteration
is materialized to the shared work folder, so losing an executor costs at most that iteration.
"""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.operators import kernels
from stampbook.operators.joins import lookup_join
from stampbook.operators.rows import union_all
from stampbook.sinks.files import Location
from stampbook.sinks.work import materialize, scratch_folder

MAX_ROWS_PER_TASK = 2_000_000
"""Approximate maximum number of edges or memberships that one task holds in memory."""

_BFS_RESULT_SCHEMA = "node long, hops int, origin long"


def connected_components(
    memberships: DataFrame, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return the ``component`` (its minimum node ID) and component ``size`` for every ``node`` that shares a link."""
    with scratch_folder(memberships.sparkSession, "components") as scratch:
        labels = _label_components(
            _filter_shared_links(memberships), scratch, task_rows
        )
        return materialize(
            lookup_join(
                labels,
                labels.groupBy("component").agg(F.count("*").alias("size")),
                "component",
            )
        )


def compute_component_labels(
    edges: DataFrame, scratch: Location, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Label every ``node`` in the edge list (``a``, ``b``) with its ``component``, identified by the minimum node ID.

    In each iteration, tasks contract their local edges, and every node is assigned the lowest-ranked root that
    any task found for it. Re-randomizing the ranks shrinks the graph by a constant factor per iteration regardless
    of its topology (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    ``edges`` should be materialized because it is read twice. The result is stored in ``scratch``.
    """
    label_history = []
    while edge_count := edges.count():
        contract_edges = partial(
            kernels.collapse_edges, seed=len(label_history), max_edges=2 * task_rows
        )
        partitioned_edges = edges.repartition(ceil(edge_count / task_rows))
        stars = materialize(
            partitioned_edges.mapInPandas(
                contract_edges, "node long, root long, rank long"
            ),
            scratch,
        )
        labels = stars.groupBy("node").agg(
            F.min_by("root", "rank").alias("label"), F.count("*").alias("roots")
        )
        labels = materialize(labels, scratch)
        label_history.append(labels.drop("roots"))
        # If no node appeared in more than one task, every star is already a complete component.
        if labels.where(F.col("roots") > 1).isEmpty():
            break
        relabeled_edges = lookup_join(
            stars.join(label_history[-1].toDF("node", "a"), "node"),
            label_history[-1].toDF("root", "b"),
            "root",
        )
        edges = materialize(
            relabeled_edges.where(F.col("a") != F.col("b")).select("a", "b").distinct(),
            scratch,
        )
    labels = label_history.pop() if label_history else edges.toDF("node", "label")
    for earlier_labels in reversed(label_history):
        merged = lookup_join(earlier_labels, labels.toDF("label", "later"), "label")
        labels = materialize(
            merged.select("node", F.coalesce("later", "label").alias("label")), scratch
        )
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return materialize(
        lookup_join(labels, component_ids, "label").drop("label"), scratch
    )


def find_nearest_origins(
    memberships: DataFrame, origins: DataFrame, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``origin`` (lowest ID on ties) and the distance in ``hops``.

    One Spark job per hop does not scale to long chains, and one task per component does not scale to large components.
    Components with up to ``task_rows`` memberships therefore use a task-local BFS of any depth. Larger ones use a
    distributed BFS that joins the frontier to the memberships, which are materialized once; each hop writes only
    what it reaches.
    """
    origin_nodes = origins.select("node", F.col("node").alias("origin"))
    with scratch_folder(memberships.sparkSession, "reach") as scratch:
        components = _filter_components_with_origins(memberships, origin_nodes, scratch)
        is_small = F.col("rows") <= task_rows
        small_components = components.where(is_small)
        large_components = components.where(~is_small)
        local_results = _run_local_bfs(
            small_components, batches=2 * small_components.count() // task_rows
        )
        results = [
            origin_nodes.withColumn("hops", F.lit(0)),
            local_results,
            _run_distributed_bfs(large_components, scratch),
        ]
        return materialize(union_all(results).select("node", "hops", "origin"))


def _filter_shared_links(memberships: DataFrame) -> DataFrame:
    """Keep memberships of links with multiple members, adding the link's minimum node ID as ``hub``."""
    link_stats = memberships.groupBy("link").agg(
        F.min("node").alias("hub"), F.count("*").alias("members")
    )
    return lookup_join(
        memberships,
        link_stats.where(F.col("members") > 1).drop("members"),
        "link",
        "inner",
    )


def _label_components(
    shared: DataFrame, scratch: Location, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    edges = shared.where(F.col("node") != F.col("hub")).select(
        F.col("node").alias("a"), F.col("hub").alias("b")
    )
    return compute_component_labels(materialize(edges, scratch), scratch, task_rows)


def _filter_components_with_origins(
    memberships: DataFrame, origin_nodes: DataFrame, scratch: Location
) -> DataFrame:
    """Keep memberships of components that contain an origin, adding the ``component`` and its number of ``rows``."""
    shared = materialize(_filter_shared_links(memberships), scratch)
    labeled = lookup_join(
        shared.drop("hub"),
        _label_components(shared, scratch).join(origin_nodes, "node", "left"),
        "node",
    )
    component_stats = labeled.groupBy("component").agg(
        F.count("*").alias("rows"), F.count("origin").alias("starts")
    )
    return materialize(
        lookup_join(
            labeled, component_stats.where(F.col("starts") > 0), "component", "inner"
        ),
        scratch,
    )


def _run_local_bfs(parts: DataFrame, batches: int) -> DataFrame:
    batches = max(batches, parts.sparkSession.sparkContext.defaultParallelism)
    # Pandas would cast a bigint column with nulls to float, so fill null origins and flag the real ones.
    batched = parts.select(
        F.pmod(F.xxhash64("component"), batches).alias("batch"),
        "node",
        "link",
        F.col("origin").isNotNull().alias("on_frontier"),
        F.coalesce("origin", "node").alias("origin"),
    )
    return batched.groupBy("batch").applyInPandas(
        kernels.search_outwards, _BFS_RESULT_SCHEMA
    )


def _run_distributed_bfs(parts: DataFrame, scratch: Location) -> DataFrame:
    """Run a breadth-first search using joins. A neighbour is unvisited unless it is in the current or previous frontier."""
    memberships = parts.select("node", "link")
    layers_dir = scratch.new_folder("layers")
    previous_frontier = frontier = (
        parts.dropna(subset="origin").select("node", "origin").distinct()
    )
    hops = 0
    while not frontier.isEmpty():
        hops += 1
        frontier_links = (
            lookup_join(memberships, frontier, "node", "inner")
            .groupBy("link")
            .agg(F.min("origin").alias("origin"))
        )
        # Materialize the links so Spark knows their size and, if small, broadcasts them instead of shuffling memberships.
        neighbours = lookup_join(
            memberships, materialize(frontier_links, scratch), "link", "inner"
        )
        unvisited = neighbours.join(
            frontier.select("node").union(previous_frontier.select("node")),
            "node",
            "anti",
        )
        next_frontier = unvisited.groupBy("node").agg(
            F.lit(hops).alias("hops"), F.min("origin").alias("origin")
        )
        previous_frontier = frontier
        frontier = materialize(next_frontier, layers_dir).drop("hops")
    spark = parts.sparkSession
    return (
        spark.read.schema(_BFS_RESULT_SCHEMA).parquet(f"{layers_dir.path}/*")
        if hops
        else spark.createDataFrame([], _BFS_RESULT_SCHEMA)
    )
