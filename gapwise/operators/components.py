"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and the number of passes grows with the logarithm of a chain's length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    greatest,
    least,
    lit,
    stack,
    when,
)

from gapwise.operators.skew import target_rows_per_task
from gapwise.storage.folders import truncate_lineage, scratch_table


def find_component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node but the roots.

    ``edges`` has two columns of the same orderable type; direction and repeats do not matter.
    """
    ends = edges.columns
    edges = edges.select(greatest(*ends).alias("high"), least(*ends).alias("low"))
    edges = truncate_lineage(edges.where(col("high") != col("low")))
    count = moved = edges.count()
    while moved:
        # A graph is often far smaller than the data that the session is set up for.
        tasks = math.ceil(count / target_rows_per_task(edges))
        edges = _small_star(_large_star(edges.coalesce(tasks), tasks), tasks)
        count, moved = edges.agg(F.count("*"), count_if("moved")).first()
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Link each node's greater neighbours to the least of itself and its neighbours."""
    both_ways = edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )
    with _with_min_neighbour(both_ways, tasks) as links:
        return truncate_lineage(
            links.where(col("neighbour") > col("node")).select(
                col("neighbour").alias("high"),
                least("node", "least").alias("low"),
                (col("least") < col("node")).alias("moved"),
            )
        )


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Link each node and its lesser neighbours to the least of them, and drop repeated edges."""
    stays = col("neighbour") == col("least")
    high = when(stays, col("node")).otherwise(col("neighbour"))
    with _with_min_neighbour(edges.toDF("node", "neighbour", "moved"), tasks) as links:
        distinct = links.groupBy(high.alias("high"), col("least").alias("low"))
        moved = bool_or(col("moved") | ~stays).alias("moved")
        return truncate_lineage(distinct.agg(moved).coalesce(tasks))


@contextmanager
def _with_min_neighbour(links: DataFrame, tasks: int) -> Iterator[DataFrame]:
    """The links, each with its node's ``least`` neighbour.

    A hub's links are aggregated before the shuffle. With the minima stored first, adaptive
    execution is free to spread them over many tasks in the join.
    """
    minima = links.groupBy("node").agg(F.min("neighbour").alias("least"))
    with scratch_table(minima.coalesce(tasks), "least-neighbours") as stored:
        yield links.join(stored, "node").coalesce(tasks)
