"""Build a tokenised training mix from raw documents.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage.
Results are materialised to the cluster's shared folder, so losing an executor only requires
recomputing part of the current stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from gapwise import build_session
from gapwise.llm import bpe, corpus, queries
from gapwise.llm.line_dedup import dedup_lines
from gapwise.llm.mixing import assign_cyclic_weights, mix_documents
from gapwise.llm.simhash import drop_near_duplicates
from gapwise.llm.toxicity import score_toxicity
from gapwise.storage.folders import loop_table, materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``data_dir``'s labels. Null texts are kept."""
    scored = score_toxicity(docs, queries.toxicity_model(docs, data_dir), keep=COLUMNS)
    return scored.where(col("score") < queries.TOXIC_FROM).select(*COLUMNS)


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines and recompute ``n_chars``, keeping every document."""
    cleaned = dedup_lines(docs.select(*COLUMNS), queries.CLOSE_LINES)
    return cleaned.withColumn("n_chars", length("text").cast("bigint")).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each SimHash cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents by source weight, excluding those without words."""
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mix_documents(
        docs.select(*COLUMNS), weights, queries.MIX_BUDGET, queries.MAX_EPOCHS
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """BPE-encode each row into ``doc_id``, ``lang``, ``source``, ``n_tokens`` and ``token_ids``.

    The ``round_trip`` column indicates whether decoding the ids reproduces the original text.
    """
    return bpe.encode_and_verify(
        docs, queries.production_codec(), ("doc_id", "lang", "source")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``. Only the final stage's table is retained."""
    docs = corpus.read_documents(spark, data_dir)
    *intermediate_stages, (last_name, last_stage) = STAGES
    with loop_table("corpus") as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, data_dir))
        return materialize(last_stage(spark, docs, data_dir), last_name)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenised training mix."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the tokenised mix")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
