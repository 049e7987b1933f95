"""Table access and shared settings for corpus jobs."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BPE_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2

PSEUDONYM_SECRET = "spark.stampbook.pseudonym.secret"
"""The Spark config property for the pseudonymisation key. Spark redacts it in logs as its name contains ``secret``."""

_INSECURE_DEFAULT_KEY = "a public key for trial runs"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table from ``<name>.parquet``."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def in_fold(fold: int, of: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the pseudonymisation key. If unset, warn and use a public default that lets anyone reverse pseudonyms."""
    secret = spark.conf.get(PSEUDONYM_SECRET, None)
    if not secret:
        warnings.warn(
            f"{PSEUDONYM_SECRET} is not set: anybody can reverse these pseudonyms",
            stacklevel=2,
        )
    return (secret or _INSECURE_DEFAULT_KEY).encode()
