import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from storeloss.llm import jobs, tokenizing
from storeloss.llm.packing import assemble_sequences, pack_documents
from storeloss.llm.tokenizing import TextEncoder
from tests.llm.corpus import random_text, table, with_conflicting_columns

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"     \n\n'1.aéà😀字\0",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(jobs.get_tokenizer_path()).read_text("utf-8"))


def token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def encode_texts(encoder, texts):
    return [
        unpack_ids(ids)
        for ids in encoder.encode(pa.array(texts, pa.string())).to_pylist()
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encode_texts(encoder, texts) == [
        token_ids(tokenizer, text) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 0)
    texts = [random_text(5000, seed) for seed in range(3)]
    assert encode_texts(encoder, texts) == [
        token_ids(tokenizer, text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Some  Words,\nand more", ""]
    expected = [token_ids(Tokenizer.from_file(str(path)), text) for text in texts]
    assert encode_texts(TextEncoder(path.read_text("utf-8")), texts) == expected


def test_supplied_documents_are_packed_contiguously(
    spark, supplied, documents, tokenizer
):
    expected = {
        doc_id: [*token_ids(tokenizer, text), 1] for doc_id, text in documents.items()
    }
    position, packed_counts = 0, Counter()
    for chunk in (
        jobs.pack_sequences(spark, supplied).orderBy("sequence_id", "offset").collect()
    ):
        ids = np.array(expected[chunk.doc_id], "<u4")
        assert (chunk.sequence_id, chunk.offset) == divmod(position, 2048)
        assert 0 < chunk.length <= 2048 - chunk.offset
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.start : chunk.start + chunk.length]
        )
        position += chunk.length
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, random_text(60_000, 1)),
        (4, "twice"),
        (4, "twice"),
        (None, "é😀"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, partitions=9))
    chunks_df = pack_documents(
        docs_df, jobs.get_tokenizer_path(), end_id=50256, window=100
    )

    sequences_df = assemble_sequences(chunks_df, pad_id=0, window=100)
    recovered = []
    for sequence in sequences_df.orderBy("sequence_id").collect():
        for offset, length, doc_id, start in sequence.boundaries:
            if start == 0:
                recovered.append((doc_id, []))
            recovered[-1][1].extend(unpack_ids(sequence.ids)[offset : offset + length])
    assert Counter((doc_id, tuple(ids)) for doc_id, ids in recovered) == Counter(
        (doc_id, (*token_ids(tokenizer, text), 50256)) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "tokens, last", [(11, [1, 1, 1, 9, 9, 9, 9, 9]), (12, [1, 1, 1, 1])]
)
def test_pads_only_last_sequence_unless_length_is_power_of_two(spark, tokens, last):
    docs_df = table(spark, [(doc_id, "") for doc_id in range(tokens)])
    chunks_df = pack_documents(docs_df, jobs.get_tokenizer_path(), end_id=1, window=8)
    sequences = (
        assemble_sequences(chunks_df, pad_id=9, window=8)
        .orderBy("sequence_id")
        .collect()
    )
    assert [unpack_ids(sequence.ids) for sequence in sequences] == [[1] * 8, last]


def test_empty_table(spark):
    assert (
        pack_documents(table(spark, []), jobs.get_tokenizer_path(), end_id=1).count()
        == 0
    )
