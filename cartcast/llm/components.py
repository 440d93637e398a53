"""Distributed connected components for graphs too large for a single machine."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.operators.lookup import Lookup, join_lookup
from cartcast.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` id, given edges between non-null ids ``a`` and ``b``.

    Each iteration contracts the graph by merging every node into its leader: the lowest-ranked of
    the node and its neighbours. Ranking by id collapses a star in one step, while a random ranking
    shrinks any graph by a constant fraction. Alternating the two keeps the iteration count
    logarithmic in the size of the largest component, even for a long chain.
    """
    edges = checkpoint(edges.select("a", "b").distinct())
    labels = (
        edges.selectExpr("explode(array(a, b)) AS node")
        .distinct()
        .selectExpr("node", "node AS component")
    )
    edges = edges.filter("a != b")
    for iteration in count():
        if edges.isEmpty():
            return labels
        leaders = _select_leaders(edges, iteration)
        labels = checkpoint(
            _replace_with_leaders(labels, "component", leaders, spread_by="node")
        )
        edges = _replace_with_leaders(
            _replace_with_leaders(edges, "a", leaders, spread_by="b"),
            "b",
            leaders,
            spread_by="a",
        )
        edges = checkpoint(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )


def _select_leaders(edges: DataFrame, iteration: int) -> Lookup:
    def build_sort_key(column: str) -> Column:
        rank = F.xxhash64(column, F.lit(iteration)) if iteration % 2 else F.col(column)
        return F.struct(rank.alias("rank"), F.col(column).alias("id"))

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (member, neighbour)")
    min_key = F.min(F.least(build_sort_key("member"), build_sort_key("neighbour")))
    return Lookup.of(
        symmetric_edges.groupBy("member").agg(min_key["id"].alias("leader"))
    )


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: Lookup, spread_by: str
) -> DataFrame:
    """Replace each id in ``column`` with its leader, leaving unmatched ids unchanged."""
    joined = join_lookup(
        df.withColumn("member", F.col(column)), leaders, ["member"], [spread_by]
    )
    return joined.withColumn(column, F.coalesce("leader", column)).select(*df.columns)
