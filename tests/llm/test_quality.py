import math
import random
import re
from collections import Counter

import pytest
import sentencepiece
import tiktoken
from pyspark.sql.functions import avg, col

from gapwise.llm import corpus
from gapwise.llm.bpe import SPLIT_PATTERN
from gapwise.llm.fertility import Vocabularies, compute_text_metrics
from gapwise.llm.quality import QUALITY_METRICS, evaluate_quality
from gapwise.llm.queries import quality_verdicts
from tests.compare import values
from tests.llm.made_up import EDGE_CASE_DOCS, create_docs_from_texts, prose, split_words

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@pytest.fixture(scope="module")
def vocabularies():
    return Vocabularies.read()


def expected_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    covered = {start + offset for start in repeat_starts for offset in range(3)}
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_metrics_match_brute_force_and_reference_tokenizers(spark, vocabularies):
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=vocabularies.piece_model
    )
    bpe_tokenizer = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabularies.ranks,
        special_tokens={},
    )
    texts = [row.text for row in EDGE_CASE_DOCS] + [
        "a b c\n\na b c\n \n \n<b> | d",
        "x x x x",
        "b c a",
    ]
    for row in compute_text_metrics(
        create_docs_from_texts(spark, texts).coalesce(1), vocabularies
    ).collect():
        text = texts[row.doc_id]
        assert tuple(row[name] for name in BASE_COUNT_COLUMNS) == expected_base_counts(
            text
        )
        metrics = [row[name] for name in QUALITY_METRICS]
        if not split_words(text):
            assert metrics == [None] * 3
            continue
        normalized = " ".join(split_words(text))
        sp_ids, bpe_ids = sp_tokenizer.encode(
            normalized
        ), bpe_tokenizer.encode_ordinary(f" {normalized}")
        probabilities = [count / len(bpe_ids) for count in Counter(bpe_ids).values()]
        entropy = -sum(p * math.log2(p) for p in probabilities)
        assert metrics == pytest.approx(
            [
                2 * row.word_chars / (len(sp_ids) + len(bpe_ids)),
                sum(map(sp_tokenizer.is_byte, sp_ids)) / len(sp_ids),
                entropy / math.log2(min(max(len(bpe_ids), 2), 512)),
            ]
        )


def test_each_metric_rejects_low_quality_text_regardless_of_duplicate_count(
    spark, vocabularies
):
    rng = random.Random(4)

    def make_random_text(alphabet, prefix=""):
        return " ".join(prefix + "".join(rng.choices(alphabet, k=6)) for _ in range(80))

    # Synthetic low-quality texts, keyed by the metric that should reject each one.
    low_quality = {
        "chars_per_token": make_random_text("qZxJ7k"),
        "byte_fallback_share": make_random_text(
            "\U000e0041\U000e0042\U000e0043", "word"
        ),
        "token_entropy": " ".join(
            f"{word} | |" for word in sorted(set(split_words(prose(0))))
        ),
    }
    korean = " ".join(
        "".join(rng.choices("가나다라마바사아자하고노도로모보소오조", k=3))
        for _ in range(80)
    )
    texts = [
        *low_quality.values(),
        korean,
        *map(prose, range(150)),
        *[low_quality["chars_per_token"]] * 400,
    ]
    rows = evaluate_quality(
        create_docs_from_texts(spark, texts), vocabularies
    ).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    for doc_id, metric in enumerate(low_quality):
        assert (
            metric in rows_by_id[doc_id].outside and not rows_by_id[doc_id].base_failed
        )
    assert rows_by_id[3].script == "Hangul"
    assert {doc_id for doc_id, row in rows_by_id.items() if row.kept} == set(
        range(3, 154)
    )


def test_base_rules_at_threshold_boundaries(spark, vocabularies):
    def make_text(num_repeats, num_words):
        return " ".join(
            ["go"] * num_repeats + [f"w{i}" for i in range(num_words - num_repeats)]
        )

    docs = create_docs_from_texts(
        spark,
        [make_text(0, 49), make_text(0, 50), make_text(25, 50), make_text(26, 50)],
    )
    actual = values(evaluate_quality(docs, vocabularies), "doc_id", "base_failed")
    assert actual == [(0, True), (1, False), (2, False), (3, True)]


def test_quality_filter_agrees_with_annotator_labels(spark, sample_tables):
    labels = corpus.read_labels(spark, sample_tables)
    labeled_results = quality_verdicts(spark, sample_tables).join(labels, "doc_id")
    by_label = labeled_results.where("n_words >= 50").groupBy("quality")
    pass_rates = dict(by_label.agg(avg(col("kept").cast("int"))).collect())
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.25


def test_handles_edge_case_docs_and_empty_input(odd_docs, no_docs, vocabularies):
    rows = evaluate_quality(odd_docs, vocabularies).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in EDGE_CASE_DOCS
    )
    assert all(row.kept is False for row in rows if row.n_words < 50)
    assert evaluate_quality(no_docs, vocabularies).count() == 0
