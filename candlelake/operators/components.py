"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the length of the longest path, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode, when

from candlelake.operators.joins import join_on_keys
from candlelake.session import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column undirected edge list to its ``root``, the component's minimum node."""
    src, dst = (col(name) for name in edges_df.columns)
    directed_df = edges_df.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    directed_df = materialize(directed_df.distinct())
    while not _has_converged(directed_df):
        directed_df = materialize(_small_star(_large_star(directed_df)))
    return directed_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's root with the minimum of that root and its neighbours."""
    min_neighbours_df = edges_df.groupBy(col("node").alias("root")).agg(
        F.min(edges_df["root"]).alias("least")
    )
    return join_on_keys(edges_df, min_neighbours_df, ["root"], "left").select(
        "node", least("root", "least").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its minimum root."""
    min_roots_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        join_on_keys(edges_df, min_roots_df, ["node"])
        .select(new_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("has_root", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("degree")
    )
    return degrees_df.where((col("has_root") == 1) & (col("degree") > 1)).isEmpty()
