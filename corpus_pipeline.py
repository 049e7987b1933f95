"""Corpus preprocessing pipeline: filter documents unsuitable for training, pseudonymise PII, and tokenise.

Each stage takes the session, the previous stage's output, and the corpus directory. All stages except the last
preserve the input columns. Null and empty texts pass every filter and produce empty token id lists, rows with a null
id are kept unless their text is filtered out, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.llm.bpe import encode_and_decode
from stampbook.llm.corpus import BPE_TOKENIZER, in_fold, get_pseudonym_key, read_table
from stampbook.llm.decontamination import drop_contaminated
from stampbook.llm.near_duplicates import drop_near_duplicates
from stampbook.llm.pseudonyms import pseudonymize_column
from stampbook.llm.tasks import materialise
from stampbook.llm.tokenizing import tokenizer_path
from stampbook.llm.toxicity import drop_toxic, fit_toxicity
from stampbook.sinks.work import scratch_folder, temporary_intermediates


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. One of five label folds is held out for evaluation."""
    return drop_toxic(
        docs,
        fit_toxicity(
            docs, read_table(spark, sf_dir, "labels").filter(~in_fold(0, of=5))
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the lowest id per near-duplicate cluster (0.8 similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of any benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with length-preserving pseudonyms, so ``n_chars`` remains valid."""
    return docs.withColumn(
        "text", pseudonymize_column(F.col("text"), get_pseudonym_key(spark))
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document and return ``doc_id``, ``n_tokens``, ``ids`` and the SHA-256 of the decoded text."""
    encoded = encode_and_decode(docs, tokenizer_path(BPE_TOKENIZER))
    return encoded.select(
        "doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("pii", hide_personal_data),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet.

    Each intermediate output is deleted as soon as the next is written, so no text containing PII remains on disk.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    with scratch_folder(spark, "pipeline") as scratch:
        for name, stage in STAGES[:-1]:
            stage_folder = scratch.new_folder(name)
            with temporary_intermediates(spark):
                docs = materialise(stage(spark, docs, sf_dir), stage_folder)
            if previous_folder:
                previous_folder.remove()
            previous_folder = stage_folder
        _, last_stage = STAGES[-1]
        return materialise(last_stage(spark, docs, sf_dir))
