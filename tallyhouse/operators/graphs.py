"""Path finding and connected components for graphs of any depth, using iterative joins and aggregations.

Edges are directed from ``via`` to ``node``. Each iteration is materialized to shared temporary storage to truncate
lineage, so plans stay small and losing an executor only reruns its own tasks. Pointer jumping halves chains in each
iteration, so a chain of a million jobs takes about twenty, and row counts stay within a constant factor of the graph
size. When many layers each depend on several nodes, paths still advance by only one to a few layers per iteration.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.operators.changes import union_all
from tallyhouse.operators.skew import skew_safe_join, top_n_per_group
from tallyhouse.sources.folders import materialized, temporary_folder

# An edge may bypass a node with at most this many unresolved incoming edges. Higher in-degree nodes are deferred.
BYPASS_WIDTH = 8

# Path lengths keep doubling around a cycle, so cap them far above any real length to avoid overflow.
_ENDLESS = 2**61

Aggregate = Callable[[str], Column]


def find_longest_paths(initial_lengths: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the longest path ``length`` to each ``node``, excluding nodes in or downstream of a cycle.

    ``initial_lengths`` gives every node's starting ``length``, and each edge adds its own ``length``.
    """
    # While acyclic nodes remain, at least one depends only on finished nodes and will finish in the next iteration.
    nodes = _contract_graph(
        initial_lengths,
        edges,
        F.max,
        lambda previous, current: current.unfinished == previous.unfinished,
    )
    return nodes.filter("finished").select("node", "known.length")


def find_nearest_origins(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nearest ``origin`` and shortest path ``length`` for each reachable ``node``, breaking ties by name."""
    nodes = _contract_graph(
        origins.withColumn("length", lit(0)),
        edges,
        F.min,
        lambda _, current: current.improved == 0,
    )
    return nodes.filter(isnotnull("known")).select("node", "known.*")


def _contract_graph(
    initial_lengths: DataFrame,
    edges: DataFrame,
    best: Aggregate,
    has_converged: Callable[[Row, Row], bool],
) -> DataFrame:
    """Apply ``_relax`` until convergence and return each node's best ``known`` path and ``finished`` flag.

    ``has_converged`` receives the ``_measure_progress`` results from before and after each iteration.

    The graph is stored as rows of ``node``, ``via`` and ``path``. A row with a ``via`` is an unresolved edge; a row
    with a null ``via`` is the best known path to its node. A node with no unresolved incoming edges is finished.
    Once it has no unresolved outgoing edges either, it is pruned from later iterations and its result is read
    back from an earlier one.
    """
    rows = initial_lengths.select(
        "node", _build_path_step(None, col("length"), col("node")).alias("step")
    )
    rows = rows.union(
        edges.select("node", _build_path_step(col("via"), col("length"), None))
    )
    with temporary_folder(edges.sparkSession) as temp_dir:
        rows = materialized(
            rows.select("node", "step.*", lit(True).alias("improved")), temp_dir
        )
        initial_stats = current_stats = _measure_progress(rows)
        path_updates = []
        while current_stats.unfinished:
            path_updates.append(rows.filter(isnull("via") & col("improved")))
            # Limit growth: bypassing only nodes with a single unresolved edge adds no rows.
            width = BYPASS_WIDTH if current_stats.size <= 2 * initial_stats.size else 1
            rows = materialized(_relax(rows, best, width), temp_dir)
            previous_stats, current_stats = current_stats, _measure_progress(rows)
            if has_converged(previous_stats, current_stats):
                break
        paths_by_node = union_all([rows, *path_updates]).groupBy("node")
        best_path = best(when(isnull("via"), col("path"))).alias("known")
        return materialized(
            paths_by_node.agg(best_path, (count("via") == 0).alias("finished"))
        )


def _measure_progress(rows: DataFrame) -> Row:
    return rows.agg(
        count("*").alias("size"),
        count_distinct(when(isnotnull("via"), col("node"))).alias("unfinished"),
        count_if(isnull("via") & col("improved")).alias("improved"),
    ).first()


def _build_path_step(
    via: Column | None, length: Column, origin: Column | None
) -> Column:
    path = struct(
        least(length, lit(_ENDLESS)).alias("length"),
        lit(origin).cast("string").alias("origin"),
    )
    return struct(lit(via).cast("string").alias("via"), path.alias("path"))


def _summarize_nodes(rows: DataFrame) -> DataFrame:
    """Return each node's ``known`` path and enough ``open_edges`` to bypass it or detect too high an in-degree."""
    return (
        top_n_per_group(
            rows, "place", ["node"], [asc_nulls_first("via")], BYPASS_WIDTH + 2
        )
        .groupBy("node")
        .agg(
            F.max(when(isnull("via"), col("path"))).alias("known"),
            collect_list(when(isnotnull("via"), struct("via", "path"))).alias(
                "open_edges"
            ),
        )
    )


def _relax(rows: DataFrame, best: Aggregate, width: int) -> DataFrame:
    """Propagate known paths along edges and bypass predecessors with at most ``width`` unresolved incoming edges.

    An edge from a finished node is removed once it has been relaxed.
    """
    length = col("path.length")
    known_path = col("known")
    shortcuts = transform(
        "open_edges",
        lambda edge: _build_path_step(
            edge["via"], length + edge["path"]["length"], None
        ),
    )
    next_edges = when(
        array_size("open_edges") > width, array(struct("via", "path"))
    ).otherwise(shortcuts)
    candidate_path = when(
        known_path.isNotNull(),
        _build_path_step(None, length + known_path["length"], known_path["origin"]),
    )
    unresolved_edges = rows.filter(isnotnull("via"))
    active_nodes = unresolved_edges.select(
        explode(array("node", "via")).alias("node")
    ).distinct()
    relaxed_rows = (
        skew_safe_join(
            unresolved_edges,
            _summarize_nodes(rows).withColumnRenamed("node", "via"),
            ["via"],
        )
        .select("node", inline(array_append(next_edges, candidate_path)))
        .filter(isnotnull("path"))
    )
    return (
        rows.filter(isnull("via"))
        .join(active_nodes, "node", "left_semi")
        .select("node", "via", "path", col("path").alias("before"))
        .unionByName(relaxed_rows, allowMissingColumns=True)
        .groupBy("node", "via")
        .agg(
            best("path").alias("path"),
            (~best("path").eqNullSafe(best("before"))).alias("improved"),
        )
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return a connected component ``label`` for each ``node`` that has an edge, ignoring edge direction.

    Each iteration relabels a node with its lowest-hash neighbour, and then with that neighbour's new label.
    This merges a constant fraction of the nodes regardless of graph topology (Boegeholz, Brand and Todor,
    "In-database connected component analysis", 2020). The label mappings are composed at the end.
    """
    with temporary_folder(edges.sparkSession) as temp_dir:
        remaining_edges, label_mappings = (
            materialized(edges.select("node", "via"), temp_dir),
            [],
        )
        while not label_mappings or not remaining_edges.isEmpty():
            label_mapping = materialized(
                _find_min_neighbours(remaining_edges, seed=len(label_mappings)),
                temp_dir,
            )
            label_mappings.append(label_mapping)
            contracted_edges = _relabel(
                _relabel(remaining_edges, "node", label_mapping), "via", label_mapping
            ).filter(col("node") != col("via"))
            canonical_edges = contracted_edges.select(
                least("node", "via").alias("node"), greatest("node", "via").alias("via")
            )
            remaining_edges = materialized(canonical_edges.distinct(), temp_dir)
        labels = label_mappings.pop()
        for label_mapping in reversed(label_mappings):
            labels = _relabel(label_mapping, "label", labels)
        return materialized(labels)


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("name"))
        for endpoint in ("node", "via")
    ]
    candidates = edges.select(
        explode(array("node", "via")).alias("node"),
        least(*hashed_endpoints).alias("lower"),
    )
    min_neighbours = candidates.groupBy("node").agg(
        F.min("lower")["name"].alias("label")
    )
    return _relabel(min_neighbours, "label", min_neighbours)


def _relabel(rows: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    # Hint a merge join: the mapping has a row per node, but its compressed size would trigger a broadcast each iteration.
    joined_df = skew_safe_join(
        rows, label_mapping.toDF(column, "renamed").hint("merge"), [column], "left"
    )
    return joined_df.withColumn(column, coalesce("renamed", column)).drop("renamed")
