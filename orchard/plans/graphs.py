"""Graph jobs: the link edge list (degrees, PageRank) and the people graph (depths, triplets)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import graph as g
from orchard.session import stored, work_dir
from orchard.sources.lines import parse_edge_list
from orchard.sources.tables import read_table

log = logging.getLogger(__name__)


def edge_list_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_edge_list(read_table(spark, data_dir, "edge_lines"))


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.in_degrees(edge_list_parse(spark, data_dir))


def top_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.top_vertex(in_degrees(spark, data_dir), "in_degree")


def pagerank(spark: SparkSession, data_dir: str, tol: float = 0.001) -> DataFrame:
    """PageRank of the edge list to a tolerance, after reporting the top in-degree vertex."""
    edges = stored(edge_list_parse(spark, data_dir), "edges")
    log.info("largest in-degree: %s", g.top_vertex(g.in_degrees(edges), "in_degree").collect())
    ranks = g.pagerank(edges, tol=tol)
    log.info("largest rank: %s", g.top_vertex(ranks, "rank").collect())
    return ranks


def nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "nodes")


def arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "arcs")


def build_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.build_vertices(nodes(spark, data_dir), arcs(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.out_degrees(arcs(spark, data_dir))


def degree_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.degree_table(build_graph(spark, data_dir), arcs(spark, data_dir))


def colleague_flag(relation: F.Column, src_name: F.Column) -> F.Column:
    """True for colleague arcs whose source name contains a lower-case 'a'."""
    return F.coalesce((relation == "colleague") & src_name.contains("a"), F.lit(False))


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = g.triplets(nodes(spark, data_dir), arcs(spark, data_dir))
    return t.select(
        "src", "dst", "relation", "src_name", "src_role", "dst_name", "dst_role",
        colleague_flag(F.col("relation"), F.col("src_name")).alias("flag"),
    )


def people_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node_id, component, size): the smallest id that each person is linked with, directly or through others."""
    found = g.connected_components(arcs(spark, data_dir)).withColumnRenamed("id", "node_id")
    every = build_graph(spark, data_dir).select("node_id").join(found, "node_id", "left").select("node_id", F.coalesce("component", "node_id").alias("component"))
    return every.join(every.groupBy("component").agg(F.count("*").alias("size")), "component").select("node_id", "component", "size")


def longest_path_depth(spark: SparkSession, data_dir: str, max_iter: int = 200) -> DataFrame:
    return g.longest_path_depth(build_graph(spark, data_dir), arcs(spark, data_dir), max_iter)


def people_distance(spark: SparkSession, data_dir: str, start: int = 1) -> DataFrame:
    """Degrees of separation: how many arcs every person is away from ``start``, and through whom."""
    return g.steps_from(build_graph(spark, data_dir), arcs(spark, data_dir), start)


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tightly each vertex's neighbours are linked: neighbours, triangles and clustering coefficient."""
    found = stored(g.triangles(stored(edge_list_parse(spark, data_dir), "edges")), "triangles")
    log.info("triangles in the graph: %s", (found.agg(F.sum("triangles")).first()[0] or 0) // 3)
    return found


def graph_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vertex and edge tables, read both back with their schemas, return the edges."""
    vertices = build_graph(spark, data_dir)
    edges = arcs(spark, data_dir).select("src", "dst", "relation")
    base = work_dir(spark, "graph")
    vertices.write.mode("overwrite").parquet(f"{base}/vertices")
    edges.write.mode("overwrite").parquet(f"{base}/edges")
    back_vertices = spark.read.schema(vertices.schema).parquet(f"{base}/vertices")
    log.info("vertices read back: %s", back_vertices.count())
    return spark.read.schema(edges.schema).parquet(f"{base}/edges")
