"""Tests for the ORC token store: lossless round trips, token offsets and predicate pushdown."""

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from stampbook.llm.token_store import (
    OrcLayout,
    read_token_range,
    read_tokens,
    write_tokens,
)
from stampbook.llm.tokenizing import tokenizer_path
from tests.llm.support import documents, make_edge_case_rows, make_random_text
from tests.support import collect_sorted_rows, count_scanned_rows

END_TOKEN_ID = 2


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return tokenizer_path("word_bpe_49k.json")


def test_edge_case_rows_round_trip_as_contiguous_token_sequence(
    spark, tmp_path, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    write_tokens(
        documents(spark, make_edge_case_rows()),
        str(tmp_path),
        tokenizer_file,
        END_TOKEN_ID,
        shards=3,
    )
    stored_rows = collect_sorted_rows(
        read_tokens(spark, str(tmp_path)), "start", "doc_id", "n_tokens", "ids"
    )
    expected = [
        (
            doc_id,
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_TOKEN_ID],
        )
        for doc_id, text in make_edge_case_rows()
    ]
    assert sorted(
        ((doc_id, ids) for _, doc_id, _, ids in stored_rows), key=str
    ) == sorted(expected, key=str)
    assert [doc_id for _, doc_id, _, _ in stored_rows] == [
        -7,
        -7,
        *range(8),
        50,
        50,
        None,
    ]
    sequence = [token_id for *_, ids in stored_rows for token_id in ids]
    assert all(
        sequence[start : start + n_tokens] == ids
        for start, _, n_tokens, ids in stored_rows
    )
    for start, stop in [
        (1, 30),
        (len(sequence) - 500, len(sequence) + 9),
        (10**9, 10**9 + 1),
    ]:
        range_rows = collect_sorted_rows(
            read_token_range(spark, str(tmp_path), start, stop), "start", "ids"
        )
        assert [token_id for _, ids in range_rows for token_id in ids] == sequence[
            start:stop
        ]


def test_lookup_scans_one_row_group_and_bloom_filter_skips_missing_key(
    spark, tmp_path, tokenizer_file
):
    layout = OrcLayout(stripe_bytes=1 << 14, bloom_false_positives=0.001)
    docs = documents(
        spark, [(2 * i, make_random_text(i % 50, 20)) for i in range(12_000)]
    )
    write_tokens(
        docs, str(tmp_path), tokenizer_file, END_TOKEN_ID, shards=1, layout=layout
    )
    (shard,) = (tmp_path / "shards").glob("*.orc")
    assert orc.ORCFile(shard).nstripes > 1 and orc.ORCFile(shard).file_version == "0.12"
    tokens_df = read_tokens(spark, str(tmp_path))
    assert (
        count_scanned_rows(tokens_df.filter("doc_id = 500"), "shards")
        == layout.rows_per_group
    )
    assert count_scanned_rows(tokens_df.filter("doc_id = 501"), "shards") == 0


def test_empty_input_creates_empty_store_that_rejects_overwrite(
    spark, tmp_path, tokenizer_file
):
    write_tokens(documents(spark, []), str(tmp_path), tokenizer_file, END_TOKEN_ID)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, []), str(tmp_path), tokenizer_file, END_TOKEN_ID)
