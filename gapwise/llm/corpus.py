"""Corpus table readers and the word, line and document definitions shared by all operators."""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    split,
    struct,
    translate,
    xxhash64,
)

from gapwise.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
PAGES_SCHEMA = "page_id bigint, url string, html string"

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_MAX_DOC_ID = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents from ``data_dir``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the annotator labels, which cover a subset of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages from ``data_dir``."""
    return spark.read.schema(PAGES_SCHEMA).parquet(table_path(data_dir, "pages"))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, name)


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return coalesce(text, lit(""))


def extract_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace; null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(f"{_WORD_CHARACTER}+"), 0)


def lines(text: Column | str) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return split(text, "\n")


def has_word(text: Column) -> Column:
    """Return whether the text contains any character other than ASCII whitespace."""
    return text.rlike(_WORD_CHARACTER)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only the ASCII letters A to Z, regardless of locale."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Return a key that identifies a document and sorts by ``doc_id``, nulls last.

    Rows with the same id but different text are distinct documents. Duplicate rows share a key.
    """
    non_null_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID))
    return struct(non_null_id.alias("id"), xxhash64("text").alias("content"))
