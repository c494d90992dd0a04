import os
import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import tokens
from tallyhouse.llm.bins import pack_best_fit_decreasing, improve_by_swaps
from tallyhouse.llm.jobs import packing_plan, training_sequences
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.tables import read_table
from tallyhouse.sources.tables import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edge_case_documents, prose


def tokenizer_file(name=tokens.DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def token_ids(texts, tokenizer_path):
    encode = Tokenizer.from_file(tokenizer_path).encode
    return {
        n: encode(text or "", add_special_tokens=False).ids + [0]
        for n, text in texts.items()
    }


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def check_contiguous_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.offset, piece.length)):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert [
            piece.offset for piece in sequence
        ] == offsets and total_length <= capacity
    return list(sequences.values())


def assert_valid_packing(plan, texts):
    expected = [
        (doc_id, start // 2048, start, len(piece), zlib.crc32(pack_token_ids(piece)))
        for doc_id, ids in token_ids(texts, tokenizer_file()).items()
        for start in range(0, len(ids), 2048)
        for piece in [ids[start : start + 2048]]
    ]
    pieces = plan.collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    lower_bound = sum(piece.length for piece in pieces) / 2048
    assert len(check_contiguous_sequences(pieces, 2048)) < 1.005 * lower_bound + 1


def test_sample_packing_is_near_optimal(spark, sample_folder):
    texts = dict(
        read_table(spark, sample_folder, "documents").select("doc_id", "text").collect()
    )
    assert_valid_packing(packing_plan(spark, sample_folder), texts)


def test_edge_case_rows(spark):
    assert_valid_packing(
        packing_plan(spark, {"documents": edge_case_documents(spark)}), EDGE_CASE_TEXTS
    )


def test_splits_only_documents_over_max_length(spark):
    texts = {n_words: "a " * n_words for n_words in (2046, 2047, 2048, 4095)}
    assert_valid_packing(
        packing_plan(spark, {"documents": documents(spark, texts)}), texts
    )


def test_empty_table(spark):
    assert packing_plan(spark, {"documents": documents(spark, {})}).collect() == []


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_document_tokens_round_trip_through_sequences(spark, name):
    texts = {n: prose(n, n % 30) + "\n\n x" for n in range(80)}
    tokenizer_path = tokenizer_file(name)
    tables = {"documents": documents(spark, texts)}
    restored = {}
    for row in training_sequences(spark, tables, 128, tokenizer_path).collect():
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.length]
        ):
            restored[doc_id] = row.ids[4 * start : 4 * stop]
    assert restored == {
        n: pack_token_ids(ids) for n, ids in token_ids(texts, tokenizer_path).items()
    }


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHE_BYTES", 2000)
    encoder = tokens.CachingEncoder(Path(tokenizer_file()).read_text())
    texts = {n: prose(n % 3, 300) for n in range(8)}
    for n, ids in token_ids(texts, tokenizer_file()).items():
        assert encoder.encode(pa.array([texts[n]]))[0].tolist() == ids[:-1]


def test_multi_group_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(3)
    rows = [(n, 0, rng.randint(1, 60), "stale") for n in range(2000)]
    pieces = literal_table(
        spark, rows, "doc_id bigint, piece int, length bigint, offset string"
    )
    first, second = (
        check_contiguous_sequences(
            pack_pieces(pieces.repartition(n_partitions), 100, 150).collect(), 100
        )
        for n_partitions in (2, 5)
    )
    assert len(first) < 1.01 * sum(row[2] for row in rows) / 100
    assert sorted([piece.doc_id for piece in sequence] for sequence in first) == sorted(
        [piece.doc_id for piece in sequence] for sequence in second
    )


def test_swaps_use_fewer_bins_than_best_fit():
    sizes = [5, 4, 3, 3, 3, 2]
    initial_bins = pack_best_fit_decreasing(
        [[item] for item in range(len(sizes))], sizes, 10
    )
    assert len(initial_bins) == 3
    assert len(improve_by_swaps(initial_bins, sizes, 10)) == 2


@given(st.lists(st.integers(0, 50), max_size=60))
def test_swaps_preserve_items_and_never_reduce_sum_of_squared_loads(sizes):
    def compute_loads(bins):
        return [sum(sizes[item] for item in items) for items in bins]

    initial_bins = pack_best_fit_decreasing(
        [[item] for item in range(len(sizes))], sizes, 50
    )
    initial_loads = compute_loads(initial_bins)
    bins = improve_by_swaps(initial_bins, sizes, 50)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert max(compute_loads(bins), default=0) <= 50 and len(bins) <= len(initial_loads)
    assert sum(load**2 for load in compute_loads(bins)) >= sum(
        load**2 for load in initial_loads
    )
