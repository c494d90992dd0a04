"""Compare against SentencePiece using synthetic variants of the public model with other settings."""

import os
import random
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tallyhouse.llm import respelling
from tallyhouse.llm.jobs import piece_round_trip
from tallyhouse.llm.piece_model import (
    BYTE,
    UNUSED,
    USER_DEFINED,
    _iter_protobuf_fields,
    read_piece_model,
)
from tallyhouse.llm.pieces import DEFAULT_MODEL, PieceCodec
from tests.llm.corpus import EDGE_CASE_TEXTS, edge_case_documents
from tests.llm.test_pieces import (
    EDGE_CASE_TEXTS_FOR_ENCODING,
    reference_tokenization,
    encoded,
)
from tests.support import assert_rows

USER_DEFINED_PIECES = ("<turn>", "<turn>>", "n><t", "\n\n\n", "Ｑ！", "▁<x>▁", "́q")
FRAGMENTS = [
    *USER_DEFINED_PIECES,
    *[
        "",
        " ",
        " ",
        "   ",
        "▁",
        "\t",
        "\n",
        "\x00",
        "\x01",
        "\xa0",
        "​",
        "　",
        "´",
        "¨",
    ],
    *["the", "The", "e", "́", "q", "ﬁ", "㍿", "ﷺ", "ｶ", "ﾞ", "Ａ", "½", "ᄀ", "ᅡ", "ᆨ"],
    *["𠮷", "𓀀", "<tur", " <x> ", "<s>"],
]


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def field(number: int, value: int | bytes) -> bytes:
    if isinstance(value, bytes):
        return encode_varint(8 * number + 2) + encode_varint(len(value)) + value
    return encode_varint(8 * number) + encode_varint(value)


@cache
def vocabulary(with_bytes: bool) -> bytes:
    model_proto = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    pieces = [
        value for number, value in _iter_protobuf_fields(model_proto) if number == 1
    ]
    filtered_pieces = [
        piece
        for piece in pieces
        if with_bytes or dict(_iter_protobuf_fields(piece)).get(3) != BYTE
    ]
    return b"".join(field(1, piece) for piece in filtered_pieces)


def build_model_proto(
    rule_name=None,
    collapse_spaces=False,
    add_dummy_prefix=True,
    with_bytes=True,
    own=(),
    kind=USER_DEFINED,
):
    extra_pieces = b"".join(
        field(1, field(1, piece.encode()) + field(3, kind)) for piece in own
    )
    normalizer_spec = field(3, add_dummy_prefix) + field(4, collapse_spaces)
    if rule_name:
        settings = dict(
            _iter_protobuf_fields(
                SentencePieceNormalizer(rule_name=rule_name).serialized_model_proto()
            )
        )
        normalizer_spec += field(2, dict(_iter_protobuf_fields(settings[3]))[2])
    trainer_spec = field(3, 2) + field(35, with_bytes)
    return (
        vocabulary(with_bytes)
        + extra_pieces
        + field(2, trainer_spec)
        + field(3, normalizer_spec)
    )


@pytest.mark.parametrize(
    "rules, squeeze, leading, with_bytes, own",
    [
        *product(
            [None, "nmt_nfkc"],
            [False, True],
            [False, True],
            [False],
            [USER_DEFINED_PIECES],
        ),
        ("nmt_nfkc", True, True, False, ()),
        ("nfkc_cf", True, True, True, USER_DEFINED_PIECES),
        ("nfkc", False, True, True, ()),
    ],
)
def test_encoding_and_decoding_match_sentencepiece(
    rules, squeeze, leading, with_bytes, own, monkeypatch
):
    monkeypatch.setattr(respelling, "_WALKED_AT_ONCE", 101)
    model_proto = build_model_proto(rules, squeeze, leading, with_bytes, own)
    rng = random.Random(0)
    codec = PieceCodec(read_piece_model(model_proto))
    processor = SentencePieceProcessor(model_proto=model_proto)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 9))) for _ in range(4000)
    ]
    texts = [
        *EDGE_CASE_TEXTS_FOR_ENCODING,
        *random_texts,
        "".join(map(chr, range(0x3400))),
    ]
    assert encoded(codec, texts) == processor.encode(texts)
    assert encoded(codec, ["", " "]) == processor.encode(["", " "])

    edge_case_ids = [
        0,
        1,
        2,
        *map(processor.piece_to_id, ["▁", "▁▁", "▁a", "b", "<0x20>", "<0xE2>", *own]),
    ]
    id_lists = [rng.choices(edge_case_ids, k=rng.randint(1, 5)) for _ in range(3000)]
    decoded = codec.decode(
        np.concatenate(id_lists), np.array([len(ids) for ids in id_lists])
    )
    assert decoded.to_pylist() == processor.decode(id_lists)


def test_edge_case_rows_with_typical_training_settings(spark, tmp_path):
    model_file = tmp_path / "usual.model"
    model_file.write_bytes(
        build_model_proto("nmt_nfkc", True, with_bytes=False, own=USER_DEFINED_PIECES)
    )
    digests = piece_round_trip(
        spark, {"documents": edge_case_documents(spark)}, str(model_file)
    )
    assert_rows(
        digests,
        reference_tokenization(
            SentencePieceProcessor(str(model_file)), EDGE_CASE_TEXTS
        ),
    )


def test_rejects_unsupported_pieces():
    with pytest.raises(
        ValueError, match="has unused pieces, has pieces with unmarked spaces"
    ):
        read_piece_model(build_model_proto(own=["a b"], kind=UNUSED))
