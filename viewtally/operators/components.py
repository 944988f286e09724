"""Connected components of links between the pages of a domain."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from viewtally.operators.joins import join_lookup
from viewtally.schemas import PAGE_KEY
from viewtally.storage.scratch import materialize

LINKS_PER_TASK = 500_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` of a string edge list (``domain``, ``a``, ``b``) with its ``component``.

    While any domain has more than ``links_per_task`` edges, the graph is shrunk by randomised
    contraction (Boegeholz, Brand and Todor, 2020): each node is mapped to the member of its
    neighbourhood with the lowest hash. That takes a logarithmic number of passes even on one long
    chain. Each domain's remaining graph is then solved in a single task.
    """
    links, contractions = materialize(links), []
    for seed in count():
        if (
            links.groupBy("domain")
            .count()
            .filter(col("count") > links_per_task)
            .isEmpty()
        ):
            break
        contractions.append(materialize(_find_min_neighbours(links, seed)))
        links = materialize(_contract_edges(links, contractions[-1]))

    labels = links.groupBy("domain").applyInArrow(
        _compute_local_components, "domain STRING, node STRING, component STRING"
    )
    for node_to_hub in reversed(contractions):
        hub_labels = materialize(labels).withColumnRenamed("node", "hub")
        labels = join_lookup(node_to_hub, hub_labels, ["domain", "hub"], "left").select(
            "domain", "node", coalesce("component", "hub").alias("component")
        )
    return labels


def with_component_stats(members: DataFrame) -> DataFrame:
    """Add the size, total ``views`` and ``lead_page`` of each page's ``component``.

    The lead page is the most viewed member. Stats are aggregated and joined back, so a component's
    rows are never collected into one task.
    """
    members = materialize(members)
    key = ["domain", "component"]
    component_stats = members.groupBy(*key).agg(
        F.min(struct(-col("views"), "page"))["page"].alias("lead_page"),
        F.count("*").alias("group_pages"),
        F.sum("views").alias("group_views"),
    )
    return join_lookup(members, materialize(component_stats), key, "inner").select(
        *PAGE_KEY, "views", "lead_page", "group_pages", "group_views"
    )


def find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map nodes ``0..num_nodes-1`` to their component's lowest node, given edges ``a[i]-b[i]``."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[a] != parent[b]).any():
        a, b = parent[a[unmerged]], parent[b[unmerged]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent


def _compute_local_components(links: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays(
        [*links["a"].chunks, *links["b"].chunks]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    roots = find_component_roots(*np.split(endpoints.indices.to_numpy(), 2), len(nodes))
    domain = pa.repeat(links["domain"][0], len(nodes))
    return pa.table({"domain": domain, "node": nodes, "component": nodes.take(roots)})


def _find_min_neighbours(links: DataFrame, seed: int) -> DataFrame:
    a, b = (
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("hub"))
        for endpoint in "ab"
    )
    candidates = links.select(
        "domain", explode(array("a", "b")).alias("node"), least(a, b)
    )
    min_neighbour = F.min("offer")["hub"].alias("hub")
    return (
        candidates.toDF("domain", "node", "offer")
        .groupBy("domain", "node")
        .agg(min_neighbour)
    )


def _contract_edges(links: DataFrame, node_to_hub: DataFrame) -> DataFrame:
    for endpoint in "ab":
        joined = join_lookup(
            links,
            node_to_hub.withColumnRenamed("node", endpoint),
            ["domain", endpoint],
            "inner",
        )
        links = joined.drop(endpoint).withColumnRenamed("hub", endpoint)
    return (
        links.filter(col("a") != col("b"))
        .select("domain", least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
