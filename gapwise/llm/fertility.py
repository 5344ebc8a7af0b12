"""Text metrics: word counts, repetition and tokenizer fertility under public vocabularies."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, size

from gapwise.llm.arrays import let
from gapwise.llm.bpe import SPLIT_PATTERN, read_ranks
from gapwise.llm.corpus import has_word, lines, null_to_empty, resolve_tokenizer_path
from gapwise.llm.execution import Occurrences, map_chunks

SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Thai",
    "Hangul",
    "Hiragana",
    "Han",
)
OTHER_SCRIPT = "Other"

# Entropy grows with text length and plateaus at roughly this many tokens.
_ENTROPY_TOKENS = 512
_SYMBOLS = "[#*$%&|<>]"
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_repeat_words bigint, script string, "
    "chars_per_token double, byte_fallback_share double, token_entropy double"
)


@dataclass(frozen=True)
class Vocabularies:
    """A SentencePiece model with byte fallback, and the merge ranks of a byte-level BPE."""

    piece_model: bytes
    ranks: dict[bytes, int]

    @classmethod
    def read(
        cls,
        directory: str | None = None,
        model_file: str = "piece_bpe_32k.model",
        ranks_file: str = "byte_bpe_multi_50k.tiktoken",
    ) -> Vocabularies:
        """Load both files from ``directory``, which defaults to ``TOKENIZER_DIR``."""
        model = resolve_tokenizer_path(model_file, directory).read_bytes()
        return cls(model, read_ranks(resolve_tokenizer_path(ranks_file, directory)))


def compute_text_metrics(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Return ``doc_id``, ``lang`` and these metrics for each full ``text``, treating null as empty.

    - ``n_words``, ``word_chars`` (total code points in words) and ``n_symbols``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by a repeated trigram;
    - ``script``: the dominant script, one of ``SCRIPTS`` or ``OTHER_SCRIPT``;
    - ``chars_per_token``: ``word_chars`` divided by the mean token count of the two tokenizers;
    - ``byte_fallback_share``: the fraction of SentencePiece tokens that are raw bytes;
    - ``token_entropy``: the entropy of the byte-level tokens, normalized by that of a sequence of
      distinct tokens of the same length, capped at 512 tokens.

    The last three ignore whitespace and are null for a text without words.
    """

    def count_duplicates(values: Column) -> Column:
        return (size(values) - size(array_distinct(values))).cast("bigint")

    text = null_to_empty("text")
    n_dup_lines = let(F.filter(lines(text), has_word), count_duplicates)
    projected = docs.select("doc_id", "lang", n_dup_lines.alias("n_dup_lines"), "text")
    keep_cols = ("doc_id", "lang", "n_dup_lines")
    return map_chunks(
        projected,
        text,
        keep_cols,
        _METRICS_SCHEMA,
        partial(_TextMetricsKernel, vocabularies),
    )


class _TextMetricsKernel:
    """Computes metrics for a chunk of texts, tokenizing each distinct word only once."""

    def __init__(self, vocabularies: Vocabularies) -> None:
        self._pieces = sentencepiece.SentencePieceProcessor(
            model_proto=vocabularies.piece_model
        )
        self._is_byte = np.array(self._pieces.is_byte(list(range(len(self._pieces)))))
        self._bytes = tiktoken.Encoding(
            "bytes",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabularies.ranks,
            special_tokens={},
        )

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        words = Occurrences.of_words(texts)
        n_rows = len(texts)
        distinct_words = words.distinct.to_pylist()
        ids_type = pa.list_(pa.int32())
        pieces = pa.array(self._pieces.encode(distinct_words, num_threads=1), ids_type)
        tokens = pa.array(
            [self._bytes.encode_ordinary(f" {word}") for word in distinct_words],
            ids_type,
        )
        word_lengths = pc.utf8_length(words.distinct).to_numpy()
        is_fallback = self._is_byte[pieces.flatten().to_numpy()]
        fallback_counts = np.bincount(
            pc.list_parent_indices(pieces).to_numpy(), is_fallback, len(distinct_words)
        )

        def sum_per_row(per_word: pa.Array | np.ndarray) -> np.ndarray:
            return words.per_row(np.asarray(per_word), n_rows).astype(np.int64)

        n_words = np.bincount(words.row, minlength=n_rows)
        word_chars = sum_per_row(word_lengths)
        n_pieces, n_tokens = (
            sum_per_row(pc.list_value_length(ids)).clip(1) for ids in (pieces, tokens)
        )
        ratios = (
            2 * word_chars / (n_pieces + n_tokens),
            sum_per_row(fallback_counts) / n_pieces,
            _token_entropy(words, tokens, n_tokens)
            / np.log2(n_tokens.clip(2, _ENTROPY_TOKENS)),
        )
        return [
            pa.array(n_words),
            pa.array(word_chars),
            pa.array(sum_per_row(pc.count_substring_regex(words.distinct, _SYMBOLS))),
            pa.array(_count_repeated_words(words, n_rows)),
            _detect_dominant_script(words, word_lengths, n_rows),
            *(pa.array(ratio, pa.float64(), mask=n_words == 0) for ratio in ratios),
        ]


def _token_entropy(
    words: Occurrences, tokens: pa.ListArray, n_tokens: np.ndarray
) -> np.ndarray:
    word_tokens = tokens.take(words.code)
    row_indices = np.repeat(words.row, pc.list_value_length(word_tokens).to_numpy())
    packed_keys, counts = np.unique(
        row_indices << 32 | word_tokens.flatten().to_numpy(), return_counts=True
    )
    probs = counts / n_tokens[packed_keys >> 32]
    return np.bincount(packed_keys >> 32, probs * np.log2(1 / probs), len(n_tokens))


def _count_repeated_words(words: Occurrences, n_rows: int) -> np.ndarray:
    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(left.astype(np.int64) << 32 | right)
        return pairs.dictionary_encode().indices.to_numpy()

    starts = np.flatnonzero(words.row[:-2] == words.row[2:])
    first, second, third = (words.code[starts + offset] for offset in range(3))
    trigram_ids = encode_pairs(
        encode_pairs(words.row[starts], first), encode_pairs(second, third)
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    covered = np.zeros(len(words.row), bool)
    covered[np.add.outer(repeated_starts, np.arange(3))] = True
    return np.bincount(words.row[covered], minlength=n_rows)


def _detect_dominant_script(
    words: Occurrences, word_lengths: np.ndarray, n_rows: int
) -> pa.Array:
    """Return each row's dominant script. Only words with letters count, under their first match."""
    names = (OTHER_SCRIPT, *SCRIPTS)
    script_ids = np.zeros(len(word_lengths), np.int64)
    has_letter = np.asarray(pc.match_substring_regex(words.distinct, r"\pL"))
    unassigned = np.flatnonzero(has_letter)
    for script_id, name in enumerate(SCRIPTS, 1):
        unassigned_words = words.distinct.take(unassigned)
        matches = np.asarray(
            pc.match_substring_regex(unassigned_words, rf"\p{{{name}}}")
        )
        script_ids[unassigned[matches]] = script_id
        unassigned = unassigned[~matches]
    flat_indices = words.row * len(names) + script_ids[words.code]
    char_counts = np.bincount(
        flat_indices, (word_lengths * has_letter)[words.code], n_rows * len(names)
    )
    return pa.array(names).take(char_counts.reshape(n_rows, -1).argmax(axis=1))
