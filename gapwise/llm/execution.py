"""Helpers for running Arrow kernels on size-bounded chunks and cleaning up shuffle files early."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gapwise.spark import default_settings

# Intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 2**20

Kernel = Callable[[pa.Array], Sequence[pa.Array]]


def map_chunks(
    df: DataFrame,
    input_col: Column,
    keep_cols: Sequence[str],
    kernel_ddl: str,
    kernel_factory: Callable[[], Kernel],
) -> DataFrame:
    """Apply a kernel to ``input_col`` and return ``keep_cols`` followed by its output columns.

    Args:
        kernel_ddl: DDL schema of the arrays that the kernel returns.
        kernel_factory: builds the kernel, once per task.
    """
    kernel_schema = StructType.fromDDL(kernel_ddl)
    passthrough_cols = [
        name for name in keep_cols if name.lower() not in kernel_schema.names
    ]
    projected = df.select(
        *(col(f"`{name.replace('`', '``')}`") for name in passthrough_cols), input_col
    )
    schema = StructType(projected.schema.fields[:-1] + kernel_schema.fields)
    names = schema.names

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = kernel_factory()
        for chunk in iter_chunks(batches):
            *passthrough, values = chunk.columns
            yield pa.record_batch([*passthrough, *kernel(values)], names=names)

    return projected.toDF(
        *(f"_{index}" for index in range(len(passthrough_cols) + 1))
    ).mapInArrow(apply_kernel, schema)


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose last column holds at most ``CHUNK_BYTES`` plus one value."""
    for batch in batches:
        values = batch.columns[-1]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        ends = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        _, starts, counts = np.unique(
            ends // CHUNK_BYTES, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, counts)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace and return the row index of each word, and the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    return pc.list_parent_indices(word_lists).filter(
        non_empty
    ).to_numpy(), words.filter(non_empty)


class Occurrences(NamedTuple):
    """Dictionary-encoded items: item i is ``distinct[code[i]]`` and belongs to ``row[i]``."""

    row: np.ndarray
    code: np.ndarray
    distinct: pa.Array

    @classmethod
    def of_words(cls, texts: pa.Array) -> Occurrences:
        """Dictionary-encode the words of ``texts``, preserving their order."""
        row_indices, words = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(
            row_indices, encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
        )

    def per_row(self, values: np.ndarray, n_rows: int) -> np.ndarray:
        """Sum ``values``, given per distinct item, over the items of each row."""
        return np.bincount(self.row, values[self.code], n_rows)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a job's shuffle files once its result is stored."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
