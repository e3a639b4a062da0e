"""Integration tests for the corpus pipeline, where each stage consumes the previous output."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quotewright.llm import corpus
from quotewright.llm.mixing import BLOCK_DOCUMENTS, POSITION
from quotewright.llm.packing import WINDOW_PIECES
from quotewright.llm.tokens import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    TOKEN_DTYPE,
    get_default_tokenizer_path,
)
from quotewright.sources.scratch import materialize
from tests.comparison import final_plan, collect_sorted_rows
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    TextGenerator,
    make_documents,
    with_conflicting_columns,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def test_stages_remove_injected_defects_and_keep_clean_documents(spark, tmp_path):
    gen = TextGenerator(1)
    clean = {n: gen.text(80) for n in range(200)} | {200: gen.text(30_000)}
    # Synthetic low-quality documents.
    junk = {
        n: " ".join(f"{word}###" for word in gen.words(300)) for n in range(300, 330)
    }
    passage = gen.text(60)
    unique_texts = {400: gen.text(70), 401: gen.text(70)}
    duplicates = {500: clean[1], 501: gen.edited(clean[2], 1)}
    overlapping = {n: f"{passage} {text}" for n, text in unique_texts.items()} | {
        402: passage
    }
    texts = clean | junk | duplicates | overlapping | {600: None, 601: ""}
    rows = [
        (n, text, "web" if 20 < n < 180 else ("books", None)[n % 2])
        for n, text in texts.items()
    ]
    labels = [{"doc_id": n, "quality": int(n in clean)} for n in [*clean, *junk][::2]]
    pq.write_table(
        pa.Table.from_pylist(labels, LABEL_SCHEMA), tmp_path / "labels.parquet"
    )

    results = [with_conflicting_columns(make_documents(spark, [*rows, rows[3]]))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == results[0].dtypes for result in results[:-2])
    assert results[-2].dtypes == [*results[0].dtypes, (POSITION, "bigint")]
    _, filtered, deduped, trimmed, mixed, packed = (
        result.collect() for result in results
    )

    assert sorted(row.doc_id for row in filtered) == sorted(
        [*clean, 3, *duplicates, *overlapping]
    )
    assert sorted(row.doc_id for row in deduped) == [*clean, *overlapping]
    assert {row.doc_id: row.text for row in trimmed} == clean | unique_texts
    assert all(
        row.n_chars == len(row.text) and row.n_removed == "own n_removed"
        for row in trimmed
    )
    sizes = Counter(row.source for row in mixed)
    # The long document gives "books" 2.5x the text of "web", so it is downsampled to 1 / 1.6.
    assert sizes == pytest.approx(
        {"web": 159, None: 21, "books": 14}, abs=BLOCK_DOCUMENTS - 1
    )
    assert {row.doc_id for row in packed} == {row.doc_id for row in mixed}
    tokenizer = Tokenizer.from_file(str(get_default_tokenizer_path()))
    for row in mixed:
        ids = b"".join(
            piece.ids for piece in sorted(packed) if piece.doc_id == row.doc_id
        )
        expected = tokenizer.encode(row.text, add_special_tokens=False).ids
        assert np.frombuffer(ids, TOKEN_DTYPE).tolist() == [*expected, END_OF_DOCUMENT]


def test_every_prefix_of_packed_output_preserves_mixture_weights(spark, tmp_path):
    gen = TextGenerator(2)
    sizes = {"posts": 9600, "web": 3200, "books": 800}
    max_words = {"posts": 40, "web": 120, "books": 480}
    rows = [
        (n, "word " * gen.randint(1, max_words[source]), source)
        for n, source in enumerate(Counter(sizes).elements())
    ]
    mixed = corpus_pipeline.mix_to_weights(
        spark, make_documents(spark, rows), str(tmp_path)
    )
    assert "Sort" not in final_plan(mixed)
    packed = corpus_pipeline.pack_sequences(spark, materialize(mixed), str(tmp_path))
    pieces = collect_sorted_rows(packed, "sequence_id", "offset", "length", "doc_id")
    totals = Counter(rows[piece[3]][2] for piece in pieces)
    seen = Counter()
    lengths = Counter()
    for count, (sequence_id, offset, length, doc_id) in enumerate(pieces, 1):
        seen[rows[doc_id][2]] += 1
        deviation = max(
            abs(seen[name] - count * totals[name] / len(pieces)) for name in sizes
        )
        assert (
            deviation
            < (WINDOW_PIECES / 4 if count % WINDOW_PIECES else 0) + 2 * BLOCK_DOCUMENTS
        )
        assert offset == lengths[sequence_id] <= SEQUENCE_TOKENS - length
        lengths[sequence_id] += length
    num_windows = len(pieces) // WINDOW_PIECES + 1
    assert (
        num_windows > 5
        and len(lengths) <= lengths.total() / SEQUENCE_TOKENS + num_windows
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_nulls_and_missing_length_column(spark, tmp_path, name):
    pq.write_table(LABEL_SCHEMA.empty_table(), tmp_path / "labels.parquet")
    rows = [(None, "no id"), (None, None), (1, None), (2, ""), (3, "tie"), (3, "tie")]
    docs = make_documents(spark, rows).drop("n_chars")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    expected_ids = {"quality_classifier": [3, 3], "minhash_near_dedup": [1, 3]}.get(
        name, [1, 2, 3, 3]
    )
    assert [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")] == [
        None,
        None,
        *expected_ids,
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name, schema in (("documents", DOCUMENT_SCHEMA), ("labels", LABEL_SCHEMA)):
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_large_id_lists_filter_correctly_without_broadcast(at_scale, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", 2)
    docs = make_documents(at_scale, [(n, "text") for n in (None, 1, 2, 5)])
    assert collect_sorted_rows(
        corpus.filter_by_ids(docs, at_scale.range(3)), "doc_id"
    ) == [(1,), (2,)]
    unmatched = corpus.exclude_ids(docs, at_scale.range(3))
    assert collect_sorted_rows(unmatched, "doc_id") == [
        (None,),
        (5,),
    ] and "Broadcast" not in final_plan(unmatched)
