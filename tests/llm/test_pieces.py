import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import backtracking, pieces
from tallyhouse.llm.backtracking import BacktrackingTokenizer, apply_bpe_merges
from tallyhouse.llm.jobs import piece_round_trip
from tallyhouse.llm.piece_model import read_piece_model
from tallyhouse.llm.pieces import DEFAULT_MODEL, PieceCodec, decode_ids, encode_texts
from tallyhouse.llm.tables import read_table
from tallyhouse.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan

EDGE_CASE_TEXTS_FOR_ENCODING = [
    *(" " * size + "x" + " " * size for size in range(40)),
    "▁a▁▁b ▁",
    "<s> </s> <unk> <0x41>",
    "\x00\x01 a\x01b \x7f�﻿\r\n\r\n",
    "日本語のテキスト、𠮷野家 🧑‍🚀 Ελληνικά русский عربي",
    "=" * 67 + "-" * 35 + "." * 19 + " 1234567890",
]


@pytest.fixture(scope="module")
def model_bytes():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model_bytes):
    return SentencePieceProcessor(model_proto=model_bytes)


@pytest.fixture(scope="module")
def codec(model_bytes):
    return PieceCodec(read_piece_model(model_bytes))


def encoded(codec, texts):
    ids, counts = codec.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, np.cumsum(counts))[:-1]]


def reference_tokenization(processor, texts):
    for doc_id, text in texts.items():
        ids = processor.encode(text or "")
        hash_inputs = ",".join(map(str, ids)), processor.decode(ids) if ids else ""
        yield doc_id, len(ids), *(
            sha256(value.encode()).hexdigest() for value in hash_inputs
        )


@settings(max_examples=300)
@given(
    st.dictionaries(
        st.text("abc", min_size=2, max_size=5), st.integers(0, 3), min_size=1
    ),
    st.text("abcx", max_size=60),
)
def test_backtracking_matches_bpe_for_any_vocabulary_with_ties(scores, text):
    tokenizer = BacktrackingTokenizer(scores)
    sizes = tokenizer.sizes[tokenizer.split(text)]
    assert sizes.tolist() == [len(part) for part in apply_bpe_merges(text, scores)]


def test_backtracks_when_longest_match_has_no_valid_continuation():
    tokenizer = BacktrackingTokenizer({"cd": 3, "ab": 2, "abc": 1})
    assert [tokenizer.tokens[token] for token in tokenizer.split("abcd")] == [
        "ab",
        "cd",
    ]


def test_encoding_edge_cases_and_random_pieces_matches_sentencepiece(codec, library):
    rng = random.Random(0)
    vocabulary = [library.id_to_piece(piece_id) for piece_id in range(len(library))]
    random_texts = ["".join(rng.choices(vocabulary, k=30)) for _ in range(3000)]
    texts = [*EDGE_CASE_TEXTS_FOR_ENCODING, *vocabulary, *random_texts]
    assert encoded(codec, texts) == library.encode(texts)


@given(st.lists(st.text(), min_size=1))
def test_encoding_arbitrary_texts_matches_sentencepiece(codec, library, texts):
    assert encoded(codec, texts) == library.encode(texts)


def test_word_and_pair_cache_eviction_does_not_change_token_ids(
    model_bytes, library, monkeypatch
):
    monkeypatch.setattr(pieces, "MAX_CACHE_BYTES", 500)
    monkeypatch.setattr(backtracking, "MAX_REMEMBERED_PAIRS", 20)
    codec = PieceCodec(read_piece_model(model_bytes))
    for text in map(prose, range(5)):
        assert encoded(codec, [text]) == library.encode([text])


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(1)
    byte_ids = [
        library.piece_to_id(f"<0x{byte:02X}>") for byte in b" \xff\xed\xe2\x96\x81"
    ]
    edge_case_ids = [
        0,
        1,
        2,
        *byte_ids,
        *map(library.piece_to_id, ["▁", "▁▁", "▁a", "b"]),
    ]
    id_lists = [rng.choices(edge_case_ids, k=rng.randint(1, 6)) for _ in range(3000)]
    id_lists += [rng.choices(range(len(library)), k=50) for _ in range(200)]
    df = literal_table(spark, enumerate(id_lists), "doc_id int, ids array<int>")
    assert_rows(decode_ids(df), enumerate(map(library.decode, id_lists)))


def test_decodes_edge_case_id_lists(spark, library):
    word_ids = library.encode("word")
    rows = [
        (1, None),
        (2, []),
        (3, [None, -1, 10**6]),
        (4, word_ids),
        (4, word_ids),
        (None, word_ids),
    ]
    rows = with_conflicting_columns(
        literal_table(spark, rows, "doc_id int, given array<int>")
    )
    rows = rows.drop("ids").withColumnRenamed("given", "ids")
    assert_rows(decode_ids(rows), [(1, ""), (2, ""), (3, " ⁇ " * 3), (4, "word")])
    assert decode_ids(rows.limit(0)).collect() == []


def test_sample_matches_sentencepiece_without_shuffle(spark, library, sample_folder):
    texts = dict(
        read_table(spark, sample_folder, "documents").select("doc_id", "text").collect()
    )
    digests = piece_round_trip(spark, sample_folder)
    assert_rows(digests, reference_tokenization(library, texts))
    assert "Exchange" not in physical_plan(digests)


def test_edge_case_rows_match_sentencepiece_and_round_trip(spark, library):
    docs = edge_case_documents(spark)
    assert_rows(
        piece_round_trip(spark, {"documents": docs}),
        reference_tokenization(library, EDGE_CASE_TEXTS),
    )
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_TEXTS.items()]
    assert_rows(decode_ids(encode_texts(docs)), expected)


def test_empty_table(spark):
    assert piece_round_trip(spark, {"documents": documents(spark, {})}).collect() == []


def test_rejects_non_bpe_model(model_bytes):
    # Append a synthetic trainer spec that sets the model type to unigram, overriding the original.
    with pytest.raises(ValueError, match="model is not of the merge type$"):
        read_piece_model(model_bytes + b"\x12\x02\x18\x01")
