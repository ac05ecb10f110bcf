"""Tests for byte-level BPE, using the ``tokenizers`` library as the reference implementation."""

import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from motorlake.llm.bpe import decode_ids, encode_texts, load_vocabulary
from motorlake.llm.queries import load_default_vocabulary, read_table, token_digests
from tests.llm.texts import documents, table, with_conflicting_columns, words
from tests.support import get_data_dir

TEXT_FRAGMENTS = [
    *"'''   \n\t\u00a0\u2028\x1c\x85\0aastmdSé1٣!😀中",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )


def encode_with_reference(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=6
    )
)
def test_encode_matches_reference_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == encode_with_reference(library, texts)
    assert vocabulary.decode(ids).to_pylist() == texts


def test_merges_do_not_cross_text_boundaries(vocabulary, library):
    texts = ["it'", "s ", "a<|endof", "text|>", " ", " ", "", "we'l", "l"]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


def test_encode_matches_reference_for_long_words_and_unicode(vocabulary, library):
    code_points = [cp for cp in range(0, 0x32500, 7) if not 0xD800 <= cp < 0xE000]
    texts = [
        "a" * 100_001,
        "".join(words(1, 2000)),
        "".join(f"{chr(cp)}'s" for cp in code_points),
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_reference_for_arbitrary_ids(vocabulary, library, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, "twice"),
        (None, "twice"),
        (3, " ".join(words(2, 400_000))),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    decoded_df = decode_ids(encode_texts(docs_df, vocabulary), vocabulary)
    assert decoded_df.columns == docs_df.columns
    assert [row[:2] for row in decoded_df.collect()] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert encode_texts(documents(spark, []), vocabulary).isEmpty()


def test_null_and_unknown_ids_are_skipped(spark, vocabulary):
    ids_df = table(
        spark, "ids array<int>", [(None,), ([64, None, -1, 99_999, 65],)], partitions=1
    )
    assert [row.text for row in decode_ids(ids_df, vocabulary).collect()] == ["", "ab"]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"))


def test_token_digests_match_reference(spark, library):
    data_dir = get_data_dir("sf0.001")
    docs = sorted(read_table(spark, data_dir, "documents").collect())
    assert sorted(token_digests(spark, data_dir).collect()) == [
        (
            doc.doc_id,
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(doc.text.encode()).hexdigest(),
        )
        for doc, ids in zip(
            docs,
            encode_with_reference(library, [doc.text for doc in docs]),
            strict=True,
        )
    ]
