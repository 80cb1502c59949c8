"""Hierarchy resolution and connected components in a logarithmic number of iterations.

Each iteration is a join whose result is checkpointed to shared storage, which truncates the lineage
and limits recomputation after an executor failure to part of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.joins import join_skewed
from tallylake.session import IterationCheckpointer


def resolve_roots(parents_df: DataFrame) -> DataFrame:
    """Follow `parent` links to find the `root` and `depth` of each `node`.

    `parents_df` must have one row per node. A root is a node with a null parent or no row. Both columns
    are null for a node that is in a cycle or leads into one.

    Uses pointer jumping, which doubles the distance covered in each iteration. Every iteration resolves
    at least one node of any unresolved acyclic path, so when the count stops falling, only cycles remain.
    """
    checkpointer = IterationCheckpointer()
    state_df = checkpointer.store(
        parents_df.select(
            "node",
            "parent",
            F.coalesce("parent", "node").alias("root"),
            F.col("parent").isNotNull().cast("bigint").alias("depth"),
            F.col("parent").isNull().alias("finished"),
        )
    )
    unresolved_count = state_df.filter(~F.col("finished")).count()
    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        state_df = checkpointer.store(_pointer_jump(state_df))
        unresolved_count, previous_count = (
            state_df.filter(~F.col("finished")).count(),
            unresolved_count,
        )
    return state_df.select(
        "node",
        "parent",
        F.when(F.col("finished"), F.col("root")).alias("root"),
        F.when(F.col("finished"), F.col("depth").cast("int")).alias("depth"),
    )


def _pointer_jump(state_df: DataFrame) -> DataFrame:
    ancestors_df = state_df.select(
        F.col("node").alias("root"),
        F.struct("root", "depth", "finished").alias("ahead"),
    )
    joined_df = state_df.filter(~F.col("finished")).join(ancestors_df, "root", "left")
    return state_df.filter("finished").unionByName(
        joined_df.select(
            "node",
            "parent",
            F.coalesce("ahead.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("ahead.depth", F.lit(0))).alias("depth"),
            F.coalesce("ahead.finished", F.lit(True)).alias("finished"),
        )
    )


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each `node` to `leader`, the minimum node in its connected component.

    `input_edges_df` has the columns `left` and `right`. Leaders themselves get no output row. Uses the
    large-star/small-star algorithm of Kiveris et al. (2014), which never increases the edge count
    and never enumerates pairs of a node's neighbours.
    """
    checkpointer = IterationCheckpointer()
    edges_df = checkpointer.store(
        input_edges_df.filter(F.col("left") != F.col("right"))
        .select(
            F.greatest("left", "right").alias("node"),
            F.least("left", "right").alias("leader"),
        )
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = checkpointer.store(_small_star(_large_star(edges_df)))
    return edges_df


def _with_min_neighbour(edges_df: DataFrame, endpoint_col: str) -> DataFrame:
    """Add `least`, the minimum neighbour of the node in `endpoint_col`, or null if none is smaller than it."""
    min_neighbours_df = edges_df.groupBy(F.col("node").alias(endpoint_col)).agg(
        F.min("leader").alias("least")
    )
    return join_skewed(edges_df, min_neighbours_df, [endpoint_col])


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges_df, "leader").select(
        "node", F.coalesce("least", "leader").alias("leader")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = F.when(F.col("leader") == F.col("least"), F.col("node")).otherwise(
        F.col("leader")
    )
    return (
        _with_min_neighbour(edges_df, "node")
        .select(node.alias("node"), F.col("least").alias("leader"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node is either a leader or a leaf attached to exactly one leader."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "leader")).alias("leads", "name")
    )
    roles_df = endpoints_df.groupBy("name").agg(
        F.count_if(F.col("leads") == 0).alias("follows"), F.max("leads").alias("leads")
    )
    return roles_df.filter(F.col("follows") + F.col("leads") > 1).isEmpty()
