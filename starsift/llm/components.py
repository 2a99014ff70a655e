"""Connected components of a graph, computed across a cluster or locally within a task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.frames import saved_steps
from starsift.operators.keys import aggregate_salted_groups, with_salt
from starsift.sources.tables import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` of the edges (`a`, `b`) to `component_id`, its smallest reachable node.

    The smallest node of each component is omitted. Each iteration shortcuts a node's edge to its
    smallest neighbor by one hop and moves its other edges to that neighbor. Path lengths halve,
    the edge count never grows, and every component converges to a star graph.
    """
    with saved_steps(input_edges.sparkSession, "components") as save:
        edges = save(
            _build_edges(
                input_edges, F.col("a"), F.col("b"), moved=F.lit(True)
            ).distinct()
        )
        while not edges.filter("moved").isEmpty():
            edges = save(_rewire_edges(edges))
        components = edges.selectExpr(
            "child AS node", "parent AS component_id"
        ).distinct()
        return materialize(components, "components")


def union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges in place into `roots`, a union-find array of smallest reachable indices.

    A task that finds many edges emits only these roots, so at most one edge per node.
    """
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _rewire_edges(edges: DataFrame) -> DataFrame:
    salted = with_salt(edges, "child", "parent")
    endpoints = salted.select(
        F.explode(F.array("child", "parent")).alias("node"), "parent", "_lane"
    )
    min_parents = aggregate_salted_groups(
        endpoints, ["node"], F.min("parent").alias("lowest")
    )
    for endpoint in ("child", "parent"):
        lookup = min_parents.withColumnsRenamed(
            {"node": endpoint, "lowest": f"{endpoint}_lowest"}
        )
        salted = salted.join(lookup, [endpoint, "_lane"])
    is_min_parent = F.col("parent") == F.col("child_lowest")
    src = F.when(is_min_parent, F.col("child")).otherwise(F.col("child_lowest"))
    is_converged = is_min_parent & (F.col("parent") == F.col("parent_lowest"))
    return _build_edges(salted, src, F.col("parent_lowest"), moved=~is_converged)


def _build_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("child"), F.least(src, dst).alias("parent")
    return df.filter(src != dst).select(*endpoints, moved.alias("moved"))
