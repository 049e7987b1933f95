"""Queries that run each operator with standard parameters on a full table in a corpus directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.llm import quality
from stampbook.llm.bpe import encode_and_decode
from stampbook.llm.capture_index import build_index, find_captures
from stampbook.llm.corpus import (
    BPE_TOKENIZER,
    END_OF_DOCUMENT,
    PIECE_VOCABULARY,
    in_fold,
    get_pseudonym_key,
    read_table,
)
from stampbook.llm.decontamination import find_benchmark_items
from stampbook.llm.language_model import fit_language_model, score_documents
from stampbook.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from stampbook.llm.pseudonyms import pseudonymize
from stampbook.llm.repeats import deduplicate_substrings
from stampbook.llm.token_store import read_tokens, with_packed_ids, write_tokens
from stampbook.llm.tokenizing import tokenizer_path
from stampbook.llm.toxicity import fit_toxicity, score_toxicity
from stampbook.llm.warc import read_records, write_archives
from stampbook.sinks.work import scratch_folder, create_scratch_folder


def warc_capture_index(
    spark: SparkSession, corpus_dir: str, path: str | None = None
) -> DataFrame:
    """Archive and index all pages at ``path`` (default: a new scratch folder), then read back each URL's records."""
    path = path or create_scratch_folder(spark, "archive").path
    pages = read_table(spark, corpus_dir, "pages")
    build_index(write_archives(pages, path, captured_at=datetime.now(UTC)), path)
    size = F.octet_length("payload").cast("long")
    digest = F.sha1("payload")
    return read_records(find_captures(pages.select("url"), path), path).select(
        "page_id",
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token ids and decoded text."""
    docs = read_table(spark, corpus_dir, "documents")
    return encode_and_decode(docs, tokenizer_path(BPE_TOKENIZER), packed=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard threshold of 0.85 on five-word shingles and flag each cluster's lowest id."""
    return find_near_duplicates(
        read_table(spark, corpus_dir, "documents"), SimilarityConfig(threshold=0.85)
    )


def lattice_likelihood(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on six of the corpus's seven folds."""
    docs = read_table(spark, corpus_dir, "documents")
    is_held_out = in_fold(2, of=7)
    with scratch_folder(spark, "word-counts") as scratch:
        model = fit_language_model(
            docs.filter(~is_held_out), tokenizer_path(PIECE_VOCABULARY), folder=scratch
        )
        scores = score_documents(docs, model)
    return scores.withColumns(
        {"held_out": is_held_out, "train_tokens": F.lit(model.tokens).cast("long")}
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def toxic_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages, using a model trained on 80% of the labels."""
    docs = read_table(spark, corpus_dir, "documents")
    is_held_out = in_fold(0, of=5)
    model = fit_toxicity(
        docs, read_table(spark, corpus_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def benchmark_containment(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum containment score, and matching benchmark items."""
    doc_matches = find_benchmark_items(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    max_containment = F.coalesce(
        F.array_max(F.transform("matches", lambda match: match.shared / match.size)),
        F.lit(0.0),
    )
    return doc_matches.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        max_containment.alias("containment"),
        "matches",
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes, including their first occurrence, and return per-document stats."""
    docs = read_table(spark, corpus_dir, "documents")
    n_spans = F.size("spans").cast("long")
    digest = F.sha2("kept", 256)
    return deduplicate_substrings(
        docs, min_bytes=200, keep_first=False, whole_characters=False
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def orc_token_store(
    spark: SparkSession, corpus_dir: str, path: str | None = None
) -> DataFrame:
    """Write token ids to ``path`` (default: a new scratch folder) and read back each document's offset and checksum."""
    path = path or create_scratch_folder(spark, "tokens").path
    write_tokens(
        read_table(spark, corpus_dir, "documents"),
        path,
        tokenizer_path(BPE_TOKENIZER),
        END_OF_DOCUMENT,
    )
    stored_tokens = with_packed_ids(read_tokens(spark, path))
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def pii_pseudonyms(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, along with the offsets of the replacements."""
    pseudonymized = pseudonymize(
        read_table(spark, corpus_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("findings").cast("long").alias("n_findings"),
        "findings",
    )


def quality_ledger(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and results under the base and standard policies."""
    metrics = quality.build_quality_metrics(read_table(spark, corpus_dir, "documents"))
    policy_results = quality.apply_policy(metrics).withColumn(
        "base_failed", quality.is_rejected(metrics, quality.BASE)
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return policy_results.select(
        *leading_cols,
        *(column for column in policy_results.columns if column not in leading_cols)
    )
