"""Tests for toxicity training and scoring. The abusive sentences are synthetic test data."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from gapwise.llm import corpus, queries
from gapwise.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    score_toxicity,
    train_toxicity,
)
from tests.compare import values
from tests.llm.made_up import EDGE_CASE_DOCS, create_docs_from_texts, prose

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which two identity groups appear only in toxic text."""
    rng, texts, labels = random.Random(10), [], []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        group = rng.choice(["deaf", "elderly"] if is_toxic else ["local", "young"])
        descriptor = rng.choice(
            ["idiots", "vermin", "morons"] if is_toxic else ["welcome", "here"]
        )
        texts.append(f"{prose(doc_id, 20)} Those {group} neighbours are {descriptor}.")
        labels.append((doc_id, int(is_toxic)))
    return create_docs_from_texts(spark, texts), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )


def test_pairing_reduces_identity_bias_and_still_detects_abuse(biased):
    neutral = pa.array(["My deaf friend bakes bread.", "An elderly neighbour waved."])
    abusive = pa.array(["Those local neighbours are VERMIN!", "What an idiotic moron."])
    baseline_model = train_toxicity(*biased, TrainingConfig(pairing=0))
    paired_model = train_toxicity(*biased)
    assert baseline_model.scores(neutral).min() > 0.7
    assert (
        paired_model.scores(neutral).max() < 0.1
        and paired_model.scores(abusive).min() > 0.7
    )


def test_surrounding_clean_text_does_not_dilute_score(biased):
    model = train_toxicity(*biased)
    abuse = "Those local neighbours are vermin."
    clean = prose(1, 20_000)
    texts = [abuse, f"{abuse} {clean}", f"{clean} {abuse}", f"{clean} {abuse} {clean}"]
    *abusive_scores, clean_score = model.scores(pa.array([*texts, clean]))
    assert min(abusive_scores) == max(abusive_scores) > 0.7 and clean_score < 0.1


def test_benign_words_sharing_a_prefix_with_toxic_words_score_low(biased):
    benign_text = "More idioms, more verbs: every morning a very moral verse."
    scores = train_toxicity(*biased).scores(
        pa.array([benign_text, "Verbs, verses, versions, idioms"])
    )
    assert scores.max() < 0.1


def test_short_stem_with_multiple_inflections_generalizes_to_unseen_form(spark):
    suffixes = ["a", "o", "en", "is", "ul"]
    texts = [
        prose(n, 20) + (f" zog{suffixes[n % 5]}" if n % 4 == 0 else "")
        for n in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(200)], LABELS_SCHEMA
    )
    assert (
        train_toxicity(create_docs_from_texts(spark, texts), labels_df).scores(
            pa.array(["the zogy"])
        )
        > 0.7
    )


def test_training_on_capped_sample_is_independent_of_partitioning(biased):
    docs_df, labels_df = biased
    config = TrainingConfig(max_examples=60)
    model = train_toxicity(docs_df, labels_df, config)
    assert model.weights and model == train_toxicity(
        docs_df.repartition(5), labels_df, config
    )


def test_held_out_accuracy(spark, sample_tables):
    scored_df = queries.toxicity_scores(spark, sample_tables).where("held_out")
    labeled_df = scored_df.join(corpus.read_labels(spark, sample_tables), "doc_id")
    confusion_matrix = Counter(values(labeled_df, "toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 0.6 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, biased, tmp_path):
    docs_df, labels_df = biased
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    models = []
    for name, label_col in (("true", col("toxic")), ("flipped", flipped_label)):
        labels_df.withColumn("toxic", label_col).write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        models.append(queries.toxicity_model(docs_df, f"{tmp_path}/{name}"))
    assert models[0] == models[1]


def test_edge_case_documents_and_labels(spark, odd_docs):
    labels = [
        (1, 1),
        (1, 0),
        (2, 0),
        (3, 1),
        (5, 0),
        (5, 0),
        (6, None),
        (None, 1),
        (8, 0),
        (99, 1),
    ]
    model = train_toxicity(odd_docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    scores = values(score_toxicity(odd_docs, model, ("doc_id", "score")))
    assert Counter(doc_id for doc_id, _ in scores) == Counter(
        row.doc_id for row in EDGE_CASE_DOCS
    )
    assert all(0 <= dict(scores)[2] <= score <= 1 for _, score in scores)


def test_no_predictive_features_yields_neutral_scores(spark):
    docs_df = create_docs_from_texts(spark, ["", "plain words"])
    model = train_toxicity(
        docs_df, spark.createDataFrame([(0, 1), (1, 0)], LABELS_SCHEMA)
    )
    assert values(score_toxicity(docs_df, model), "score") == [0.5, 0.5]


def test_empty_training_set_yields_empty_model(spark, odd_docs, no_docs):
    model = train_toxicity(no_docs, spark.createDataFrame([(1, 1)], LABELS_SCHEMA))
    assert model == ToxicityModel({}, 0.0)
    assert set(values(score_toxicity(odd_docs, model), "score")) == {0.5}
    assert score_toxicity(no_docs, model).count() == 0
