"""Connected components of a graph."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetrace.operators.skew import skew_join
from chargetrace.session import materialize


def label_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, the representative node of the connected component of ``node_col`` under ``edges`` (a, b).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each step merges every node into its neighbour with
    the lowest hash, which shrinks any graph, even a long chain, by a constant factor in expectation.
    """
    df = df.withColumn("component", F.col(node_col))
    for step in count():
        edges = materialize(_symmetrize_edges(edges))
        if edges.isEmpty():
            break
        priority = F.least(_hash_priority("a", step), _hash_priority("b", step))
        node_mapping = edges.groupBy(F.col("a").alias("node")).agg(
            F.min(priority)["node"].alias("target")
        )
        edges = _remap_nodes(_remap_nodes(edges, "a", node_mapping), "b", node_mapping)
        df = _remap_nodes(df, "component", node_mapping)
    return df


def _hash_priority(node_col: str, step: int) -> Column:
    return F.struct(
        F.xxhash64(node_col, F.lit(step)).alias("lot"), F.col(node_col).alias("node")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        .distinct()
    )


def _remap_nodes(df: DataFrame, node_col: str, node_mapping: DataFrame) -> DataFrame:
    joined = skew_join(
        df, node_mapping.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return joined.withColumn(node_col, F.coalesce("target", node_col)).drop("target")
