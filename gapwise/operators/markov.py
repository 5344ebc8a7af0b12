"""Expected total rewards of an absorbing Markov chain."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    first,
    get,
    greatest,
    inline,
    inline_outer,
    lit,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from gapwise.operators.skew import skew_safe_left_join
from gapwise.spark import create_literal_df
from gapwise.storage.folders import truncate_lineage, loop_table

CORE_STATES = 1_000

# A state is eliminated only if its fill-in (the number of new transitions) is within this limit.
_MAX_FILL = 64
_TOLERANCE = 1e-11
_ROUNDOFF_TOLERANCE = 1e-14
_ANDERSON_DEPTH = 12
_RIDGE = 1e-15


def compute_expected_rewards(
    states: DataFrame, steps: DataFrame, core_size: int = CORE_STATES
) -> DataFrame:
    """Add ``value`` to ``states``: the solution of ``value = reward + steps * value``.

    Nearly all traffic is between a few core states, whose equations are solved directly. Rare
    states, such as error messages used as event types, are unbounded in number and stay in Spark.
    Low-degree ones are eliminated, a third of a linear chain per iteration. The rest are connected
    well enough that iterating over all transitions converges quickly.

    Args:
        states: ``state``, ``visits`` (its visit count) and ``reward``.
        steps: transitions, with ``source``, ``target`` and ``share`` (the transition probability).
    """
    if states.limit(core_size + 1).count() <= core_size:
        return _solve(states, steps, core_size).select(*states.columns, "value")
    remaining = states
    steps = steps.select("source", "target", "share")
    eliminated = []
    with loop_table("states") as store_states, loop_table("steps") as store_steps:
        while remaining.count() > core_size:
            pivots = truncate_lineage(
                _select_states_to_eliminate(remaining, steps, seed=len(eliminated))
            )
            if pivots.isEmpty():
                break
            remaining, steps = _eliminate_states(pivots, remaining, steps)
            remaining, steps = store_states(remaining), store_steps(steps)
            eliminated.append(pivots)
        values = truncate_lineage(
            _solve(remaining, steps, core_size).select("state", "value")
        )
        for pivots in reversed(eliminated):
            values = truncate_lineage(values.union(_back_substitute(pivots, values)))
    return states.join(values, "state")


def _select_states_to_eliminate(
    states: DataFrame, steps: DataFrame, seed: int
) -> DataFrame:
    """Select an independent set of states with low fill-in as elimination pivots.

    Each state's ``reward`` and outgoing transitions (``onward``) are rescaled to remove self-loops.
    """
    edges = steps.where(col("source") != col("target"))
    adjacency = edges.select(
        stack(
            lit(2), "source", "target", lit(True), "target", "source", lit(False)
        ).alias("state", "neighbour", "leaves")
    )
    out_degree, in_degree = (
        greatest(count_if(col("leaves") == outgoing), lit(1))
        for outgoing in (True, False)
    )
    high_fill = (
        adjacency.groupBy("state")
        .agg((out_degree * in_degree).alias("fill"))
        .where(col("fill") > _MAX_FILL)
    )
    candidates = truncate_lineage(
        states.select("state", "reward").join(high_fill, "state", "anti")
    )

    def priority(state: str) -> Column:
        return struct(
            xxhash64(state, lit(seed)).alias("draw"), col(state).alias("name")
        )

    conflicts = adjacency.join(
        candidates.select(col("state").alias("neighbour")), "neighbour", "semi"
    )
    pivots = candidates.join(
        conflicts.where(priority("neighbour") < priority("state")), "state", "anti"
    )
    is_self_loop = col("target") == col("state")
    exit_probability = 1 - zeroifnull(F.sum(when(is_self_loop, col("share"))))
    out_transitions = collect_list(when(~is_self_loop, struct("target", "share")))
    return (
        pivots.join(steps, col("state") == col("source"), "left")
        .groupBy("state", "reward")
        .agg(exit_probability.alias("leaving"), out_transitions.alias("onward"))
        .select(
            "state",
            (col("reward") / col("leaving")).alias("reward"),
            _scale_transitions(1 / col("leaving")).alias("onward"),
        )
    )


def _scale_transitions(factor: Column) -> Column:
    return transform(
        "onward", lambda step: step.withField("share", step["share"] * factor)
    )


def _eliminate_states(
    pivots: DataFrame, states: DataFrame, steps: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the states and transitions of an equivalent chain with ``pivots`` eliminated."""
    non_pivot_steps = steps.join(
        pivots.select(col("state").alias("source")), "source", "anti"
    )
    joined = truncate_lineage(
        non_pivot_steps.join(
            pivots.withColumnRenamed("state", "target"), "target", "left"
        )
    )
    gains = joined.groupBy(col("source").alias("state")).agg(
        F.sum(col("share") * col("reward")).alias("gain")
    )
    remaining = states.join(pivots, "state", "anti").join(gains, "state", "left")
    rerouted = coalesce(
        _scale_transitions(col("share")), array(struct("target", "share"))
    )
    grouped = joined.select("source", inline(rerouted)).groupBy("source", "target")
    return (
        remaining.select(
            "state", "visits", (col("reward") + zeroifnull("gain")).alias("reward")
        ),
        grouped.agg(F.sum("share").alias("share")),
    )


def _back_substitute(pivots: DataFrame, values: DataFrame) -> DataFrame:
    """Compute the values of eliminated states from the values of their successors."""
    expected_next = zeroifnull(F.sum(col("share") * col("value")))
    return (
        pivots.select("state", "reward", inline_outer("onward"))
        .join(values.withColumnRenamed("state", "target"), "target", "left")
        .groupBy("state")
        .agg((first("reward") + expected_next).alias("value"))
    )


def _solve(states: DataFrame, steps: DataFrame, core_size: int) -> DataFrame:
    most_visited = (
        states.orderBy(desc("visits"), "state").limit(core_size + 1).collect()
    )
    core = _CoreSystem([row.state for row in most_visited[:core_size]], steps)
    values = core.with_place(states)
    values = values.withColumn("value", core.solve(values, "reward"))
    if len(most_visited) <= core_size:
        return values
    with loop_table("values") as store:
        return truncate_lineage(_iterate_until_converged(values, steps, core, store))


class _CoreSystem:
    """The linear system over the most visited states, inverted on the driver."""

    def __init__(self, names: list[str], steps: DataFrame) -> None:
        index_rows = [
            {"state": name, "place": index} for index, name in enumerate(names)
        ]
        self._places = create_literal_df(
            steps.sparkSession, index_rows, "state string, place int"
        )
        core_steps = steps.join(
            broadcast(self._places.toDF("source", "row")), "source"
        ).join(broadcast(self._places.toDF("target", "column")), "target")
        matrix = np.eye(len(names))
        for row, column, probability in core_steps.select(
            "row", "column", "share"
        ).collect():
            matrix[row, column] -= probability
        self._inverse = _invert_matrix(matrix)

    def with_place(self, states: DataFrame) -> DataFrame:
        """Add ``place``, each state's index in the core matrix, or null for a non-core state."""
        return states.join(broadcast(self._places), "state", "left")

    def solve(self, states: DataFrame, rhs_col: str) -> Column:
        """Solve the core system for right-hand side ``rhs_col``; non-core values pass through."""
        rhs_rows = sorted(
            states.select("place", rhs_col).dropna(subset="place").collect()
        )
        solution = self._inverse @ [value for _, value in rhs_rows]
        return coalesce(get(lit(solution), col("place")), col(rhs_col))


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert by Gauss-Jordan elimination, which needs no pivoting for an absorbing chain.

    The threaded LU of some OpenBLAS releases hangs in a process that has forked, as PySpark's has.
    """
    size = len(matrix)
    augmented = np.hstack([matrix, np.eye(size)])
    for pivot in range(size):
        augmented[pivot] /= augmented[pivot, pivot]
        other_rows = np.setdiff1d(np.flatnonzero(augmented[:, pivot]), pivot)
        augmented[other_rows] -= np.outer(
            augmented[other_rows, pivot], augmented[pivot]
        )
    return augmented[:, size:]


def _iterate_until_converged(
    values: DataFrame,
    steps: DataFrame,
    core: _CoreSystem,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply residual corrections to the values until they converge.

    Each iteration starts from the weighted combination of recent results that minimises their
    combined change (Anderson acceleration; see Walker and Ni, SIAM J. Numer. Anal. 49, 2011).
    Without it, long paths through rare states would need one iteration per transition.
    """
    empty_history, gram_matrix = array().cast("array<double>"), np.zeros((0, 0))
    values = values.withColumns({"changes": empty_history, "results": empty_history})
    changes = col("changes")
    results = col("results")
    scale = greatest(F.abs("value"), lit(1.0))
    while True:
        residuals = store(_with_residual(values, steps))
        change = core.solve(residuals, "residual")
        depth = min(len(gram_matrix) + 1, _ANDERSON_DEPTH)
        updated = residuals.withColumns(
            {
                "changes": F.slice(array_prepend(changes, change), 1, depth),
                "results": F.slice(
                    array_prepend(results, col("value") + change), 1, depth
                ),
            }
        )
        error, max_residual, *inner_products = updated.agg(
            F.max(F.abs(changes[0]) / scale),
            F.max(F.abs("residual") / scale),
            *(F.sum(col("visits") * changes[0] * changes[lag]) for lag in range(depth)),
        ).collect()[0]
        if error <= _TOLERANCE or max_residual <= _ROUNDOFF_TOLERANCE:
            return updated.withColumn("value", results[0])

        gram_matrix = np.pad(gram_matrix, (1, 0))[:depth, :depth]
        gram_matrix[0] = gram_matrix[:, 0] = inner_products
        next_value = sum(
            weight * results[lag]
            for lag, weight in enumerate(_anderson_weights(gram_matrix))
        )
        values = updated.withColumn("value", next_value)


def _with_residual(values: DataFrame, steps: DataFrame) -> DataFrame:
    expected_next = (
        skew_safe_left_join(
            steps, values.select(col("state").alias("target"), "value"), "target"
        )
        .groupBy(col("source").alias("state"))
        .agg(F.sum(col("share") * col("value")).alias("ahead"))
    )
    residual = col("reward") + zeroifnull("ahead") - col("value")
    return (
        values.join(expected_next, "state", "left")
        .withColumn("residual", residual)
        .drop("ahead")
    )


def _anderson_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return the weights, summing to 1, of the minimum-norm combination for this Gram matrix."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    scaled_gram = gram_matrix * np.outer(scale, scale) + _RIDGE * np.eye(
        len(gram_matrix)
    )
    weights = scale * np.linalg.solve(scaled_gram, scale)
    return (weights / weights.sum()).tolist()
