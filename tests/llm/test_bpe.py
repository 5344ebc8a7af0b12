import random
import struct
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gapwise.llm import bpe, corpus, queries
from tests.compare import values
from tests.llm.made_up import EDGE_CASE_DOCS

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("plain", **options).encode_ordinary


@pytest.fixture(scope="module")
def codec():
    return queries.production_codec()


@pytest.fixture(scope="module")
def expected_ids():
    return make_tiktoken_encoder(
        bpe.read_ranks(corpus.resolve_tokenizer_path(queries.VOCABULARY))
    )


ASSIGNED_CHARACTERS = st.characters(exclude_categories=["Cs", "Cn"])


@settings(max_examples=100, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text(ASSIGNED_CHARACTERS) | st.text("aelst' \n\t1é.", max_size=80),
        min_size=1,
    )
)
def test_token_ids_match_tiktoken(codec, expected_ids, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_encodes_pieces_around_max_matrix_width(codec, expected_ids):
    rng = random.Random(6)
    max_width = bpe.MAX_MATRIX_WIDTH
    lengths = (max_width - 1, max_width, max_width + 1, 5 * max_width)
    texts = [
        "".join(rng.choices(chars, k=n))
        for n in lengths
        for chars in ("a", "aehnrt", "=-")
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_ties_merge_leftmost_and_in_vocabulary_pieces_skip_merging():
    codec = bpe.Codec(SINGLE_BYTE_RANKS | {b"aa": 256, b"xyz": 300})
    actual = codec.encode(pa.array(["aaa", "xyz", "xyzx"])).to_pylist()
    assert actual == [[256, ord("a")], [300], list(b"xyzx")]
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Codec({b"a": 0})


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_preserves_edge_case_docs(
    odd_docs, no_docs, codec, expected_ids, packed
):
    encoded = bpe.encode(odd_docs, codec, ("doc_id", "token_ids"), packed)
    actual = values(bpe.decode(encoded, codec, ("doc_id", "n_tokens")))
    texts = [(row.doc_id, row.text or "") for row in EDGE_CASE_DOCS]
    expected = [
        (doc_id, len(expected_ids(text)), text.encode()) for doc_id, text in texts
    ]
    assert Counter(actual) == Counter(expected)
    assert bpe.decode(bpe.encode(no_docs, codec, packed=packed), codec).count() == 0


def test_sample_corpus_digests_match_reference(spark, sample_tables, expected_ids):
    expected = []
    for doc_id, text in values(
        corpus.read_documents(spark, sample_tables), "doc_id", "text"
    ):
        ids = expected_ids(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert values(queries.token_round_trip(spark, sample_tables)) == expected
