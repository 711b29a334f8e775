"""Graph algorithms implemented as iterative joins. Each iteration is checkpointed and doubles the distance covered."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from quayside.operators.skew import salted_join
from quayside.workspace import materialize

# Distances around a cycle double without bound, so they are capped at this value, far above any real depth.
_INFINITE_DEPTH = 1 << 60


def _checkpoint_iteration(
    df: DataFrame, label: str, continue_condition: Column | str
) -> tuple[DataFrame, bool]:
    """Materialize ``df`` to shared storage. Return the result and whether any row matches ``continue_condition``."""
    checkpoint = materialize(df, label)
    return checkpoint, not checkpoint.where(continue_condition).isEmpty()


def compute_shortest_hops(edges: DataFrame) -> DataFrame:
    """Compute the shortest path length in ``hops`` from each ``source`` to every other reachable ``target``.

    Uses path doubling: once all paths up to length d are known, a longer path of up to 2d is a path of exactly d
    followed by a known path. Only paths of length d are extended, so a chain produces each of its pairs once.
    """
    direct_paths = (
        edges.where("source != target")
        .select("source", "target", lit(1).alias("hops"))
        .distinct()
    )
    max_hops = 1
    paths, has_frontier = _checkpoint_iteration(
        direct_paths, "paths", col("hops") == max_hops
    )
    new_paths = paths
    while has_frontier:
        frontier = new_paths.where(col("hops") == max_hops).selectExpr(
            "source", "target AS via"
        )
        extensions = paths.selectExpr(
            "source AS via", "target", f"hops + {max_hops} AS hops"
        )
        extended_paths = (
            salted_join(extensions, frontier, ["via"])
            .where("source != target")
            .select(*paths.columns)
            .union(paths)
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
            .where(col("hops") > max_hops)
        )
        max_hops *= 2
        new_paths, has_frontier = _checkpoint_iteration(
            extended_paths, "paths", col("hops") == max_hops
        )
        paths = paths.union(new_paths)
    return paths


def compute_node_depths(edges: DataFrame) -> DataFrame:
    """Compute the ``depth`` (longest incoming path) of each ``node``; null for nodes in or downstream of a cycle.

    ``edges`` has ``source`` and ``target`` columns; a null source only declares the target node. Each state row is
    a lower bound: the node is at least ``steps`` deeper than its source or, if the source is null, at least that
    deep. Each iteration replaces resolved sources (those with no pending dependencies) with their depth and
    shortcuts sources with exactly one. This halves chains, and the state never outgrows the edge list. A resolved
    node is removed from the state once no other node references it. When an iteration resolves no more sources,
    the remaining nodes depend on a cycle.
    """
    null_source = lit(None).cast(edges.schema["source"].dataType)

    def make_bound(source: Column, steps: Column) -> Column:
        return struct(
            source.alias("source"), least(steps, lit(_INFINITE_DEPTH)).alias("steps")
        )

    def aggregate_by_node(state: DataFrame) -> DataFrame:
        return state.groupBy("node").agg(
            count("source").alias("waits"),
            F.max(when(isnull("source"), col("steps"))).alias("floor"),
            F.max("source").alias("only_source"),
            F.max(when(isnotnull("source"), col("steps"))).alias("only_steps"),
        )

    nodes = edges.select(
        explode(array_compact(array("source", "target"))).alias("node")
    )
    state = (
        nodes.select(
            "node", null_source.alias("source"), lit(0).cast("bigint").alias("steps")
        )
        .union(edges.where("source != target").select("target", "source", lit(1)))
        .distinct()
    )
    state, should_continue = _checkpoint_iteration(state, "depths", isnotnull("source"))

    pending_count = col("waits")
    steps = col("steps")
    depth_bound = make_bound(null_source, col("floor") + steps)
    bounds = (
        when(pending_count == 0, array(depth_bound))
        .when(
            pending_count == 1,
            array(
                depth_bound, make_bound(col("only_source"), col("only_steps") + steps)
            ),
        )
        .otherwise(array(make_bound(col("source"), steps)))
    )
    checkpoint_files = []
    while should_continue:
        sources = aggregate_by_node(state).withColumnRenamed("node", "source")
        pending = state.where(isnotnull("source"))
        active_nodes = pending.select(
            explode(array("node", "source")).alias("node")
        ).distinct()
        min_depths = state.where(isnull("source")).join(
            active_nodes.withColumn("used", lit(True)), "node", "left"
        )
        next_state = (
            salted_join(pending, sources, ["source"])
            .select(
                "node",
                inline(bounds),
                (pending_count == 0).alias("settled"),
                lit(False).alias("retired"),
            )
            .union(
                min_depths.select("node", "source", "steps", lit(False), isnull("used"))
            )
            .groupBy("node", "source")
            .agg(*(F.max(name).alias(name) for name in ("steps", "settled", "retired")))
        )
        checkpoint, should_continue = _checkpoint_iteration(
            next_state, "depths", "settled"
        )
        state = checkpoint.where("NOT retired")
        checkpoint_files += map(unquote, checkpoint.inputFiles())
    if checkpoint_files:
        state = state.union(
            edges.sparkSession.read.schema(state.schema)
            .parquet(*checkpoint_files)
            .where("retired")
        )
    return aggregate_by_node(state).select(
        "node", when(pending_count == 0, col("floor")).cast("int").alias("depth")
    )


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node (``leader``) in its undirected connected component, omitting the roots.

    A node's parent is its smallest neighbour. Each iteration redirects parent edges to the grandparent and all
    other edges to the parents of their endpoints, until only stars remain (Liu and Tarjan, "Simple Concurrent
    Labeling Algorithms for Connected Components", 2019). The number of edges never grows.
    """

    def normalize_edges(
        edges: DataFrame, src: Column, dst: Column, changed: Column
    ) -> DataFrame:
        endpoints = edges.select(greatest(src, dst), least(src, dst), changed).toDF(
            "high", "low", "moved"
        )
        return (
            endpoints.where("high != low")
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )

    edges = normalize_edges(input_edges, col("source"), col("target"), lit(True))
    edges, changed = _checkpoint_iteration(edges, "components", "moved")
    is_parent_edge = col("low") == col("high_parent")
    while changed:
        parents = edges.groupBy("high").agg(F.min("low").alias("high_parent"))
        with_parents = salted_join(edges, parents, ["high"])
        with_parents = salted_join(
            with_parents, parents.toDF("low", "low_parent"), ["low"], "left"
        )
        next_edges = normalize_edges(
            with_parents,
            when(is_parent_edge, col("high")).otherwise(col("high_parent")),
            coalesce("low_parent", "low"),
            ~is_parent_edge | isnotnull("low_parent"),
        )
        edges, changed = _checkpoint_iteration(next_edges, "components", "moved")
    return edges.selectExpr("high AS node", "low AS leader")
