import hashlib
import os
import random
import sys
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import documents, read_sample_rows, with_conflicting_columns
from tests.support import create_df, values
from tidewharf.llm.bpe import Tokenizer, decode, encode, read_ranks
from tidewharf.llm.pretokens import PreTokenizer
from tidewharf.llm.queries import bpe_round_trip
from tidewharf.llm.slabs import Bytes
from tidewharf.llm.tables import RANKS_FILE, load_standard_tokenizer

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_standard_tokenizer()


@pytest.fixture(scope="module")
def expected_ids():
    ranks = read_ranks(Path(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars) for n in range(6) for chars in product("'sle7! \n ", repeat=n)
    ]
    text_bytes = Bytes.of(pa.array(texts))
    pieces = Bytes(text_bytes.data, PreTokenizer().piece_offsets(text_bytes)).to_arrow(
        pa.string()
    )
    assert pieces.to_pylist() == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text("'stremvld AÉ語7٣½.😀\t\r\n\x1c\x85\xa0　"), max_size=4
    )
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_character_classes_match_tiktoken_across_unicode_planes(
    tokenizer, expected_ids
):
    code_points = [*range(0x3000), *range(0x3000, sys.maxunicode, 37)]
    texts = [f"{chr(point)}'s" for point in code_points if not 0xD800 <= point < 0xE000]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_edge_case_rows_round_trip_with_correct_offsets(spark, tokenizer, expected_ids):
    long_word = "".join(random.Random(1).choices("aenrst", k=20_000))
    texts = [None, "", "it's <|endoftext|> 語", "twice", "twice"]
    texts += [long_word, " " * 999, "ab c" * 400_000]
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    rows = decode(encode(docs, tokenizer), tokenizer).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == expected_ids(row.text or "") and row.key == "mine"
        assert row.decoded == (row.text or "").encode()
        tokens = tokenizer.decode(
            pa.array([[n] for n in row.token_ids], pa.list_(pa.int32()))
        )
        assert row.token_offsets == [0, *accumulate(map(len, tokens.to_pylist()))][:-1]


def test_invalid_utf8_and_unknown_ids_decode_to_replacement_character(spark, tokenizer):
    # The text is intentionally invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62E2")).cast("string").alias("text")
    )
    assert values(encode(invalid_df, tokenizer, decoded=True), "decoded") == [
        "a�b�".encode()
    ]
    ids_df = create_df(spark, "token_ids array<int>", [None, [], [64, -1, None, 10**6]])
    assert values(decode(ids_df, tokenizer), "decoded") == [
        b"",
        b"",
        ("a" + "�" * 3).encode(),
    ]


def test_empty_corpus_returns_no_rows(spark, tokenizer):
    assert encode(documents(spark, []), tokenizer).count() == 0


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError):
        Tokenizer({b"a": 0})


def test_sample_corpus_encoding_matches_tiktoken(spark, data_dir, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        payloads = (" ".join(map(str, ids)), text)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in payloads),
        )

    rows = read_sample_rows(data_dir, "documents")
    expected = sorted(
        build_expected_row(row["doc_id"], row["text"] or "") for row in rows
    )
    assert values(bpe_round_trip(spark, data_dir)) == expected
