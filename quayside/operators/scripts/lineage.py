"""Extract table lineage from legacy scripts and derive the migration order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    get,
    isnotnull,
    isnull,
    lit,
    transform,
)

from quayside.functions import clauses
from quayside.functions.sqltext import mask_literals
from quayside.operators import graph
from quayside.operators.scripts.corpus import INSERT_SCRIPT, parse_scripts
from quayside.operators.skew import salted_join
from quayside.workspace import materialize


def extract_lineage_edges(scripts_df: DataFrame) -> DataFrame:
    """Return one (``interface``, ``target``, ``source``) row per INSERT and source table; missing tables are null."""
    inserts_df = (
        parse_scripts(scripts_df)
        .where(col("script_kind") == INSERT_SCRIPT)
        .select(
            "interface",
            explode(
                transform(
                    "picked", lambda index: mask_literals(get("statements", index))
                )
            ),
        )
    )
    with_target_df = inserts_df.withColumn("target", clauses.target_table("col"))
    return with_target_df.select(
        "interface",
        "target",
        explode_outer(clauses.source_tables("col")).alias("source"),
    )


def table_lineage(scripts_df: DataFrame) -> DataFrame:
    """Return each pair of source and target tables with the number of INSERTs that link them."""
    edges_df = (
        extract_lineage_edges(scripts_df)
        .dropna()
        .withColumnsRenamed({"source": "source_table", "target": "target_table"})
    )
    return edges_df.groupBy("source_table", "target_table").agg(
        count("*").alias("insert_count"), F.min("interface").alias("first_interface")
    )


def downstream_impact(scripts_df: DataFrame) -> DataFrame:
    """Return the direct and transitive dependents of each table."""
    return graph.compute_shortest_hops(extract_lineage_edges(scripts_df)).toDF(
        "source_table", "dependent_table", "hops"
    )


def table_load_order(scripts_df: DataFrame) -> DataFrame:
    """Assign each table a load level higher than all its sources. Tables in or downstream of a cycle are blocked."""
    edges_df = (
        extract_lineage_edges(scripts_df)
        .where(isnotnull("target"))
        .select("source", "target")
        .distinct()
    )
    edges_df = materialize(edges_df, "links")
    source_counts_df = (
        edges_df.where("source != target").groupBy(col("target").alias("node")).count()
    )
    return (
        graph.compute_node_depths(edges_df)
        .join(source_counts_df, "node", "left")
        .select(
            col("node").alias("table_name"),
            coalesce("count", lit(0)).alias("source_count"),
            col("depth").alias("load_level"),
            isnull("depth").alias("blocked"),
        )
    )


def migration_groups(scripts_df: DataFrame) -> DataFrame:
    """Group interfaces into connected components, linked by tables that one writes and another reads or writes."""
    usage_df = (
        extract_lineage_edges(scripts_df)
        .selectExpr(
            "interface", "stack(2, target, true, source, false) AS (table_name, writes)"
        )
        .where(isnotnull("table_name"))
    )
    usage_df = materialize(usage_df.distinct(), "table_uses")
    # Link every interface that uses a table to one of its writers. This connects them all without a self-join.
    writers_df = (
        usage_df.where("writes")
        .groupBy("table_name")
        .agg(F.min("interface").alias("target"))
    )
    edges_df = salted_join(usage_df, writers_df, ["table_name"]).withColumnRenamed(
        "interface", "source"
    )
    roots_df = graph.find_component_roots(edges_df)

    interfaces_df = scripts_df.select("interface").distinct()
    members_df = interfaces_df.join(
        roots_df.withColumnRenamed("node", "interface"), "interface", "left"
    )
    non_root_counts_df = roots_df.groupBy(col("leader").alias("group_id")).count()
    groups_df = members_df.select(
        "interface", coalesce("leader", "interface").alias("group_id")
    )
    with_counts_df = salted_join(groups_df, non_root_counts_df, ["group_id"], "left")
    return with_counts_df.select(
        "interface", "group_id", (coalesce("count", lit(0)) + 1).alias("group_size")
    )
