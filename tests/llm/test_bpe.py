"""Test BPE encoding and decoding against the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaintree.llm import bpe, queries
from gaintree.operators.staging import literal_table
from tests.llm.rows import documents, generate_text, add_conflicting_columns

TEXT_FRAGMENTS = [
    *"'stdl  \n\t\u00a0\u3000\x1c\x85\0é1²!日\u0558\U0001f600",
    "re",
    "<|",
    "endoftext|>",
]
TEXTS = [
    None,
    "",
    "It's  <|endoftext|> we'LL\r\n  naïve 日本語 \U0001f600 12345 ",
    "a" * 30_000 + " " * 3000 + "-" * 3000,
    generate_text(0, 100_000),
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


def reference_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@pytest.mark.parametrize("match_special", [True, False])
def test_encode_matches_reference_for_arbitrary_text(vocabulary, match_special):
    encode = bpe.TrieEncoder(vocabulary, match_special)
    tokenizer = reference_tokenizer()
    tokenizer.encode_special_tokens = not match_special

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        texts += ["<|", "endoftext|>", "it'", "s ", "x <|endoftext|>'s"]
        assert encode(pa.array(texts)).to_pylist() == [
            tokenizer.encode(x).ids for x in texts
        ]

    assert_matches_reference()


def test_encode_matches_reference_for_every_token(vocabulary):
    texts = [token.decode(errors="replace") for token in vocabulary.token_bytes]
    encoded = bpe.TrieEncoder(vocabulary, True)(pa.array(texts)).to_pylist()
    assert encoded == [
        encoding.ids for encoding in map(reference_tokenizer().encode, texts)
    ]


def test_round_trip_query_matches_reference(spark, tmp_path):
    docs = add_conflicting_columns(documents(spark, TEXTS))
    tokenizer = reference_tokenizer()
    docs.union(docs).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in enumerate(text or "" for text in TEXTS):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected += [
            (doc_id, len(ids), *(hashlib.sha256(x).hexdigest() for x in payloads))
        ] * 2
    assert sorted(queries.bpe_round_trip(spark, str(tmp_path)).collect()) == expected


def test_decode_matches_reference_for_malformed_sequences(spark, vocabulary):
    sequences = [None, [], [50256, 64], [8582, 64, 172], [64, None, -1, 10**6, 65]]
    df = literal_table(spark, [[ids] for ids in sequences], "token_ids array<long>")
    sanitized = (
        [i for i in ids or [] if i is not None and i >= 0] for ids in sequences
    )
    expected = reference_tokenizer().decode_batch(
        list(sanitized), skip_special_tokens=False
    )
    assert [row.decoded for row in bpe.decode(df, vocabulary).collect()] == expected
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
