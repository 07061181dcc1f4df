"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the neighbour with the smallest hash and rewrites the edges
between the merged nodes. For any graph, an iteration removes a constant fraction of the nodes on
average, so a chain of n nodes takes about log n iterations, each on a smaller graph than the last.
Neighbours are only aggregated, never collected into lists, so even nodes with billions of them are safe.
"""

from contextlib import ExitStack
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize, materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the (a, b) edge list with its `component`, identified by one of that component's nodes."""
    mappings = []
    with ExitStack() as even_stack, ExitStack() as odd_stack:
        edges = even_stack.enter_context(materialized(edges.select("a", "b")))
        for seed, (current_stack, next_stack) in enumerate(
            cycle([(even_stack, odd_stack), (odd_stack, even_stack)])
        ):
            mappings.append(materialize(_contract_nodes(edges, seed)))
            edges = next_stack.enter_context(
                materialized(_contract_edges(edges, mappings[-1]))
            )
            current_stack.close()
            if edges.isEmpty():
                break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup(mapping, labels.toDF("component", "final"), "component", "left")
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _contract_nodes(edges: DataFrame, seed: int) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    lower_hash_node = F.when(
        F.xxhash64(a, F.lit(seed)) < F.xxhash64(b, F.lit(seed)), a
    ).otherwise(b)
    candidates = edges.select(
        F.explode(F.array(a, b)).alias("node"), lower_hash_node.alias("offer")
    )
    parents = candidates.groupBy("node").agg(
        F.min_by("offer", F.xxhash64("offer", F.lit(seed))).alias("next")
    )
    # One step of pointer jumping nearly halves the number of iterations on long chains.
    return lookup(parents, parents.toDF("next", "component"), "next").drop("next")


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = lookup(
        lookup(edges, mapping.toDF("a", "from"), "a"), mapping.toDF("b", "to"), "b"
    )
    canonical_edges = relabelled.select(
        F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b")
    )
    return canonical_edges.filter("a != b").distinct()
