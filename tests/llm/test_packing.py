"""Tests for chunking against direct tokenizer output, and for packing against its lower bound."""

import random
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotewright.llm.complements import pack_best_fit_decreasing, plan_sequences
from quotewright.llm.packing import (
    assemble_sequences,
    pack_pieces,
    compute_packing_layout,
    packing_query,
)
from quotewright.llm.tokens import get_default_tokenizer_path, tokenize_and_chunk
from tests.brute_force import read_table
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.builders import (
    TextGenerator,
    make_documents,
    table,
    with_conflicting_columns,
)

PIECE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "piece": pa.int32(), "length": pa.int32()}
)


def reference_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_tokens), np.array(
                piece_tokens, "<u4"
            ).tobytes()


def count_gapless_sequences(rows, capacity):
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity and set(lengths) == set(
        range(len(lengths))
    )
    return len(lengths)


def count_sequences(patterns):
    return sum(pattern.sequences for pattern in patterns)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**12)))
def test_plan_packs_each_piece_once_within_capacity(counts):
    packed_counts = Counter()
    for pieces, sequences in plan_sequences(counts, 40):
        assert (
            sequences > 0
            and 0 < sum(length * count for length, count in pieces.items()) <= 40
        )
        packed_counts.update(
            {length: count * sequences for length, count in pieces.items()}
        )
    assert packed_counts == counts


def test_complementary_lengths_pack_into_fewer_sequences_than_best_fit():
    pairs = {5: 60, 4: 60, 3: 180, 2: 60}
    triples = {49: 10, 30: 20, 17: 30, 20: 20}
    for counts, capacity, min_sequences in ((pairs, 10, 120), (triples, 100, 20)):
        assert count_sequences(plan_sequences(counts, capacity)) == min_sequences
        assert (
            count_sequences(pack_best_fit_decreasing(counts, capacity)) > min_sequences
        )


@pytest.mark.parametrize("typical_length", [60, 600, 1800])
def test_plan_for_billions_of_pieces_is_compact_and_no_worse_than_best_fit(
    typical_length,
):
    rng = random.Random(3)
    lengths = (
        int(typical_length * rng.lognormvariate(0, 0.8)) % 4096 + 1
        for _ in range(20_000)
    )
    counts = {
        length: count * rng.randint(10**6, 2 * 10**6)
        for length, count in Counter(lengths).items()
    }
    plan = plan_sequences(counts, 4096)
    assert len(plan) < 3 * 4096
    assert count_sequences(plan) <= count_sequences(
        pack_best_fit_decreasing(counts, 4096)
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_texts_match_tokenizer_and_round_trip_through_packing(
    at_scale, vocabulary
):
    gen = TextGenerator(1)
    tokenizer_path = get_default_tokenizer_path().with_name(vocabulary)
    fragments = [
        "It's",
        "'S",
        " ",
        "\n",
        "\xa0",
        "\x1f",
        "e",
        "́",
        "ΟΣ",
        "İ",
        "12",
        "!?",
        "洗😀",
    ]
    texts = [
        "".join(gen.choices([*fragments, "<|endoftext|>"], k=12)) for _ in range(200)
    ]
    rows = [*enumerate([None, "", " ", "a " * 63, "a " * 64, gen.text(20_000), *texts])]
    rows += [(None, "no id"), rows[-1]]
    docs = with_conflicting_columns(make_documents(at_scale, rows))
    packed = pack_pieces(
        with_conflicting_columns(tokenize_and_chunk(docs, tokenizer_path, 64)), 64
    )
    pieces = packed.collect()
    assert_same_rows(
        [piece[:5] for piece in pieces], reference_pieces(rows, tokenizer_path, 64)
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert count_gapless_sequences(pieces, 64) == len(sequences)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset :].startswith(piece.ids)
            and piece.rank == "own rank"
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_realistic_corpus_packs_into_minimum_number_of_sequences(spark, data_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_table(data_dir, "documents")]
    expected = reference_pieces(docs, get_default_tokenizer_path(), 4096)
    pieces = packing_query(spark, data_dir).collect()
    assert_same_rows(
        [p[:5] for p in pieces], [(*p[:4], zlib.crc32(p[4])) for p in expected]
    )
    assert count_gapless_sequences(pieces, 4096) == ceil(
        sum(p.length for p in pieces) / 4096
    )


def test_long_and_short_documents_are_interleaved_proportionally(at_scale):
    rng = random.Random(1)
    book = [(0, piece, 64) for piece in range(300)]
    posts = [(doc_id, 0, rng.randint(5, 30)) for doc_id in range(1, 2500)]
    pieces = pack_pieces(table(at_scale, book + posts, PIECE_SCHEMA), 64).collect()
    from_book = np.zeros(count_gapless_sequences(pieces, 64))
    from_book[[piece.sequence_id for piece in pieces if piece.doc_id == 0]] = 1
    rolling_counts = np.convolve(from_book, np.ones(50), "valid")
    assert abs(rolling_counts - 50 * from_book.mean()).max() < 3


def test_rows_with_duplicate_ids_get_distinct_positions(at_scale):
    rows = [(None, 0, 3)] * 400 + [(7, 0, 5)] * 400
    pieces = pack_pieces(table(at_scale, rows, PIECE_SCHEMA), 8).collect()
    assert_same_rows([piece[:3] for piece in pieces], rows)
    assert count_gapless_sequences(pieces, 8) == 400


def test_invalid_lengths_get_null_offsets_and_empty_input_returns_no_rows(spark):
    pieces = table(spark, [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, 0, 8)], PIECE_SCHEMA)
    offsets = dict(collect_sorted_rows(pack_pieces(pieces, 8), "doc_id", "offset"))
    assert offsets == {1: None, 2: None, 3: None, 4: 0}
    assert compute_packing_layout(make_documents(spark, [])).collect() == []
