"""Graph algorithms for links between URLs, with iteration counts logarithmic in path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from macrofeeds.operators.keyed import salted_join
from macrofeeds.session import materialize


def resolve_chains(edges: DataFrame, max_hops: int) -> DataFrame:
    """Resolve chains of `edges` (`node`, `next`; one per node) by pointer doubling.

    Returns each node's `end` and `hops`. Chains over the limit and cycles have `hops` greater than
    `max_hops`.
    """
    paths = materialize(
        edges.select("node", col("next").alias("end"), lit(1).alias("hops"))
    )
    for _ in range(max_hops.bit_length()):
        next_paths = paths.toDF("end", "further", "more_hops")
        paths = materialize(
            salted_join(paths, next_paths, ["end"], "left").select(
                "node",
                coalesce("further", "end").alias("end"),
                (col("hops") + zeroifnull("more_hops")).alias("hops"),
            )
        )
    return paths


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` of the undirected two-column `links` to its component's minimum node, `root`.

    Roots themselves get no row. This is the alternating large-star and small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neighbourhoods only go
    through aggregations and salted joins and are never collected, so high-degree nodes are safe.
    """
    left, right = links.columns
    edges = materialize(
        links.select(
            greatest(left, right).alias("node"), least(left, right).alias("root")
        )
        .where(col("node") != col("root"))
        .distinct()
    )
    while True:
        neighbourhoods = materialize(_neighbourhoods(edges))
        if neighbourhoods.where(~col("in_star")).isEmpty():
            return edges
        edges = materialize(
            _small_star(materialize(_large_star(edges, neighbourhoods)))
        )


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each `centre`'s minimum neighbourhood node and whether it is a star's root or leaf."""
    is_root = F.min("root") == col("centre")
    is_leaf = count("*") == 1
    return (
        edges.withColumn("centre", explode(array("node", "root")))
        .groupBy("centre")
        .agg(F.min("root").alias("least"), (is_root | is_leaf).alias("in_star"))
    )


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = neighbourhoods.select(col("centre").alias("root"), "least")
    joined = salted_join(edges, min_neighbours, ["root"])
    return joined.select("node", col("least").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    node_to_relink = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return (
        salted_join(edges, min_neighbours, ["node"])
        .select(node_to_relink.alias("node"), col("least").alias("root"))
        .distinct()
    )
