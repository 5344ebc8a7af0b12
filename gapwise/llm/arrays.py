"""Array expressions that run in near-linear time in the document length."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    from_json,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def constant_array(values: Sequence[Any], element_type: str) -> Column:
    """Build a constant array from a single JSON literal instead of one literal per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate an expression used inside a lambda for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def let_and_release(value: Column, body: Callable[[Column], Column]) -> Column:
    """Like :func:`let`, for a large value that should be freed once ``body`` is computed.

    A lambda variable keeps a reference to its last element, so a trailing null releases the value.
    """
    null_padded = array(value, lit(None))
    return transform(null_padded, lambda bound, index: when(index == 0, body(bound)))[0]


def runs(items: Column, is_run_start: Callable[[Column], Column]) -> Column:
    """Split an array bound by :func:`let` before each index > 0 where ``is_run_start`` is true."""
    indexes = transform(items, lambda _, index: index)
    run_starts = F.filter(
        indexes, lambda index: when(index == 0, True).otherwise(is_run_start(index))
    )

    def split_at(starts: Column) -> Column:
        def slice_run(start: Column, run_index: Column) -> Column:
            end = coalesce(get(starts, run_index + 1), size(items))
            return F.slice(items, start + 1, end - start)

        return transform(starts, slice_run)

    return let(run_starts, split_at)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in a logarithmic number of passes."""
    passes = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))

    def apply_pass(acc: Column, exponent: Column) -> Column:
        def combine_with_previous(current: Column, index: Column) -> Column:
            previous = get(acc, index - call_function("shiftleft", lit(1), exponent))
            return coalesce(combine(previous, current), current)

        return transform(acc, combine_with_previous)

    return aggregate(passes, values, apply_pass)


def total(values: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, value: acc + value)
