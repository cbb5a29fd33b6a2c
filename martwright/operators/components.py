"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the node with the lowest hash among itself and its neighbours.
With a new hash seed per iteration, any graph shrinks by a constant factor on average, so even a
long chain takes a logarithmic number of iterations. Neighbours are aggregated rather than collected
into lists, so high-degree nodes also scale well.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from martwright.workspace import checkpoint, temporary_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the connected components of an undirected graph with edge columns ``a`` and ``b``.

    Returns ``node`` and ``component`` (a representative node of the component) for every node with
    an edge to another node. Nodes may be of any orderable type.
    """
    mappings = []
    with temporary_tables() as store:
        edges = store(_deduplicate_edges(edges))
        while not edges.isEmpty():
            mappings.append(checkpoint(_find_merge_targets(edges, seed=len(mappings))))
            contracted = _relabel_nodes(
                _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
            )
            edges = store(_deduplicate_edges(contracted))
    if not mappings:
        return edges.limit(0).toDF("node", "component")
    # Compose the mappings starting from the last and smallest to keep the total work linear.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    a_has_lower_hash = xxhash64(lit(seed), "a") < xxhash64(lit(seed), "b")
    candidate = when(a_has_lower_hash, col("a")).otherwise(col("b"))
    candidates = edges.select(
        candidate.alias("offer"), explode(array("a", "b")).alias("node")
    )
    merge_target = min_by("offer", xxhash64(lit(seed), "offer"))
    return candidates.groupBy("node").agg(merge_target.alias("component"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.toDF(column, "_label")
    relabelled = df.join(lookup, column, "left").withColumn(
        column, coalesce("_label", column)
    )
    return relabelled.select(*df.columns)
