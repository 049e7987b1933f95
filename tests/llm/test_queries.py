"""Test the full-table queries and the pipeline on the sample corpus."""

import zlib
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stampbook.definitions import load_definition
from stampbook.llm import queries
from stampbook.llm.corpus import BPE_TOKENIZER, PSEUDONYM_SECRET, read_table
from stampbook.llm.tokenizing import tokenizer_path
from tests.llm.support import (
    documents,
    replace_words,
    make_edge_case_rows,
    make_random_text,
)
from tests.llm.test_repeats import reference_remove_repeats
from tests.support import assert_frames_equal, options, collect_sorted_rows, run_sql


@pytest.fixture(scope="module", autouse=True)
def secret(spark):
    with options(spark, {PSEUDONYM_SECRET: "a made-up key for these tests"}):
        yield


@pytest.fixture(scope="module")
def texts(small) -> list[str]:
    return (
        pq.read_table(Path(small, "documents.parquet"))
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(BPE_TOKENIZER))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.warc_capture_index, "page_records"),
        (queries.near_duplicate_groups, "near_duplicate_groups"),
        (queries.quality_ledger, "quality_measurements"),
    ],
)
def test_queries_match_sql_definitions(spark, small, query, statement):
    expected = run_sql(load_definition(statement), small)
    assert_frames_equal(query(spark, small).select(*expected.column_names), expected)


def test_token_digests_match_library(spark, small, texts, library):
    encoded = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    digests = [
        (sha256(np.array(ids, "<u4")), sha256(library.decode(ids, False).encode()))
        for ids in encoded
    ]
    expected = [
        (doc_id, len(encoded[doc_id]), *(digest.hexdigest() for digest in pair))
        for doc_id, pair in enumerate(digests)
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, small)) == expected
    offsets = [0, *accumulate(len(ids) + 1 for ids in encoded)]
    expected = [
        (doc_id, offsets[doc_id], len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        for doc_id, ids in enumerate(encoded)
    ]
    assert collect_sorted_rows(queries.orc_token_store(spark, small)) == expected


def test_repeated_passages_match_reference(spark, small, texts):
    reference_rows = reference_remove_repeats(texts, 200, keep_first=False)
    expected = [
        (*counts, len(spans), sha256(remaining_bytes).hexdigest())
        for *counts, spans, remaining_bytes in reference_rows
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, small)) == expected


def test_language_model_training_excludes_held_out_documents(spark, small):
    rows = queries.lattice_likelihood(spark, small).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert {row.held_out for row in rows if row.n_known < row.n_tokens} == {True}


def test_toxicity_f1_score_on_held_out_labels(spark, medium):
    scored = (
        queries.toxic_passages(spark, medium)
        .filter("held_out")
        .join(read_table(spark, medium, "labels"), "doc_id")
    )
    predictions, labels = np.array(collect_sorted_rows(scored, "predicted", "toxic")).T
    assert 2 * (predictions & labels).sum() / (predictions.sum() + labels.sum()) >= 0.85


def test_pipeline_applies_every_stage(spark, tmp_path, library):
    # The toxic words and the card number are synthetic.
    benchmark_item = make_random_text(1, 30)
    clean_text = make_random_text(2, 200)
    rows = [
        (100 + n, f"{make_random_text(100 + n, 30)} {'snork blarg' if n < 20 else ''}")
        for n in range(80)
    ]
    rows += [
        (200, clean_text),
        (201, replace_words(clean_text, [7])),
        (202, f"{make_random_text(3, 500)} {benchmark_item}"),
        (203, "pay 4111111111111111"),
    ]
    corpus = {
        "documents": documents(spark, rows + make_edge_case_rows()).toArrow(),
        "labels": pa.table({"doc_id": range(100, 180), "toxic": [1] * 20 + [0] * 60}),
        "benchmark": pa.table({"item_id": [0], "text": [benchmark_item]}),
    }
    for name, table in corpus.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    actual = collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids"
    )
    assert [doc_id for doc_id, _ in actual] == [
        -7,
        -7,
        *range(8),
        50,
        *range(120, 180),
        200,
        203,
        None,
    ]
    assert dict(actual)[200] == library.encode(clean_text, add_special_tokens=False).ids
    plaintext_ids = library.encode("pay 4111111111111111", add_special_tokens=False).ids
    assert dict(actual)[203] != plaintext_ids and len(dict(actual)[203]) == len(
        plaintext_ids
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_return_empty_output_for_empty_input(spark, small, name, stage):
    empty_df = documents(spark, [])
    actual = stage(spark, empty_df, small)
    assert actual.collect() == [] and (
        name == "bpe" or actual.columns == empty_df.columns
    )
