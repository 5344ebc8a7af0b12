"""End-to-end tests for the corpus pipeline. The abusive sentences are synthetic test data."""

from collections import Counter

import corpus_pipeline
from gapwise.llm import bpe, corpus, queries
from gapwise.storage.folders import materialize
from tests.compare import values
from tests.llm.made_up import Doc, prose, create_docs_df

FOOTER = "Subscribe to our newsletter for more stories"


def write(spark, data_dir, docs, labels):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_takes_effect_and_preserves_clean_docs(spark, tmp_path):
    clean = {doc_id: prose(doc_id) for doc_id in range(60)}
    toxic = {
        doc_id: f"{prose(doc_id)} You worthless idiot." for doc_id in range(60, 80)
    }
    duplicates = {
        80: f"{prose(80)}\n{FOOTER}.",
        81: f"{prose(81)}\n{FOOTER}!",
        82: clean[0],
        83: clean[0],
        84: clean[1].upper(),
    }
    rows = [
        Doc(n, text, source="abc"[n % 3])
        for n, text in (clean | toxic | duplicates).items()
    ]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(75)]
    data_dir = write(spark, tmp_path, create_docs_df(spark, rows), labels)

    docs = corpus.read_documents(spark, data_dir)
    stage_texts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == corpus.read_documents(spark, data_dir).dtypes
        stage_texts[name] = values(docs, "doc_id", "text")
    assert dict(stage_texts["toxicity"]) == clean | duplicates
    assert dict(stage_texts["line_dedup"]) == clean | duplicates | {
        81: prose(81),
        82: "",
        83: "",
    }
    assert dict(stage_texts["simhash_near_dedup"]).keys() == {*clean, 80, 81, 82}
    assert set(Counter(stage_texts["source_mixing"]).values()) == {1, 2}
    assert abs(len(stage_texts["source_mixing"]) - 1.5 * 62) <= 2

    encoded = corpus_pipeline.tokenize(spark, docs, data_dir)
    decoded = values(bpe.decode(encoded, queries.production_codec()))
    assert decoded == [
        (doc_id, text.encode()) for doc_id, text in stage_texts["source_mixing"]
    ]


def test_tokenize_stage_validates_round_trip(spark, tmp_path, monkeypatch):
    docs = create_docs_df(spark, [Doc(0, "Grüße 😀"), Doc(1, ""), Doc(2, None)])

    def collect_round_trip_flags():
        return values(
            corpus_pipeline.tokenize(spark, docs, str(tmp_path)), "doc_id", "round_trip"
        )

    assert collect_round_trip_flags() == [(0, True), (1, True), (2, True)]
    # Deliberately corrupt the vocabulary so the round trip fails for non-empty text.
    codec = queries.production_codec()
    codec.tokens = codec.tokens[::-1]
    monkeypatch.setattr(queries, "production_codec", lambda: codec)
    assert collect_round_trip_flags() == [(0, False), (1, True), (2, True)]


def test_all_stages_handle_edge_case_docs(spark, odd_docs, tmp_path):
    data_dir = write(spark, tmp_path, odd_docs, [(1, 0), (5, None), (None, 1)])
    result = corpus_pipeline.run(spark, data_dir).collect()
    assert result and all(row.n_tokens == len(row.token_ids) > 0 for row in result)


def test_handles_empty_input(spark, no_docs, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, no_docs, [])).count() == 0
