"""Token ids stored as ORC shards in ascending ``doc_id`` order.

ORC stores the ids of a stripe as one run-length-encoded integer stream, and Spark reads different stripes in
different tasks. Within a stripe, a row index records the ``doc_id`` range and a Bloom filter for every row group, so
a document lookup decodes only the matching row groups.

A store is a folder with ``shards/``, the ORC files, and ``manifest/``, one row per shard with its global token
offset. The manifest is written last, from the stored shards; a store without one cannot be read.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.llm.arrays import sizes_to_bounds
from stampbook.llm.tasks import map_batches, map_column, slice_batches
from stampbook.llm.tokenizing import broadcast_tokenizer, library_encoder, pack_ids

MAX_SHARDS = 1_000_000
"""Limits the size of the manifest, which is broadcast."""

_SHARD_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_MANIFEST_SCHEMA = "shard int, documents long, tokens long, first_token long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. Stripes are the unit of parallel reads, and row groups (1,000+ rows) of data skipping."""

    stripe_bytes: int = 16 << 20
    rows_per_group: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return the layout as options for Spark's ORC writer."""
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",  # This version uses the more compact RLEv2 integer encoding.
            "orc.stripe.size": self.stripe_bytes,
            "orc.row.index.stride": self.rows_per_group,
            "orc.rows.between.memory.checks": min(self.rows_per_group, 5000),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    shards: int | None = None,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Encode each ``text``, append ``eos_id``, and write the ids to ``path``, which must not already hold a store.

    ``shards`` defaults to the session's number of shuffle partitions. Null or empty text encodes to just ``eos_id``.
    Every row is stored: null ids sort last, and rows that share an id are ordered by text hash. Other columns are
    ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if shards > MAX_SHARDS:
        raise ValueError(f"a store has at most {MAX_SHARDS} shards")
    tokenizer_json = broadcast_tokenizer(spark, tokenizer_file)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in slice_batches(batches):
            ids = library_encoder(tokenizer_json.value)(batch["text"].fill_null(""))
            sizes = ids.value_lengths().to_numpy() + 1
            bounds = sizes_to_bounds(sizes)
            ids_with_eos = np.insert(
                ids.flatten().to_numpy(), ids.offsets.to_numpy()[1:], eos_id
            )
            columns = {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "offset": token_offset + bounds[:-1],
            }
            yield pa.record_batch(
                columns
                | {
                    "n_tokens": sizes,
                    "ids": pa.ListArray.from_arrays(bounds, ids_with_eos),
                }
            )
            token_offset += bounds[-1]

    # Sort before encoding, because sampling for range partitioning evaluates the input a second time.
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        docs.select("doc_id", "text")
        .repartitionByRange(shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encoded = map_batches(
        encode_shard,
        sorted_docs.withColumn("shard", F.spark_partition_id()),
        _SHARD_SCHEMA,
    )
    encoded.write.options(**layout.options()).orc(f"{path}/shards")

    sizes = (
        _read_shards(spark, path)
        .groupBy("shard")
        .agg(F.count("*"), F.sum("n_tokens").alias("tokens"))
    )
    first_token = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    sizes.select("*", first_token).toDF(
        "shard", "documents", "tokens", "first_token"
    ).write.orc(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to ORC, which skips data using statistics, row indexes and Bloom filters.
    """
    joined = _read_shards(spark, path).join(
        F.broadcast(read_manifest(spark, path)), "shard"
    )
    return joined.select(
        "doc_id",
        (F.col("first_token") + F.col("offset")).alias("start"),
        "n_tokens",
        "ids",
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the documents clipped to the token range ``[start, stop)``, with the same schema as ``read_tokens``.

    The manifest identifies the overlapping shards, and the stripes of all others are pruned using ORC statistics.
    """
    manifest = read_manifest(spark, path)
    overlapping = manifest.filter(
        (F.col("first_token") < stop) & (F.col("first_token") + F.col("tokens") > start)
    )
    min_shard, max_shard = overlapping.select(F.min("shard"), F.max("shard")).first()
    joined = (
        _read_shards(spark, path)
        .filter(F.col("shard").between(min_shard, max_shard))
        .join(F.broadcast(overlapping), "shard")
    )
    doc_start = F.col("first_token") + F.col("offset")
    slice_start = F.greatest(doc_start, F.lit(start))
    length = F.least(doc_start + F.col("n_tokens"), F.lit(stop)) - slice_start
    ids = F.slice("ids", (slice_start - doc_start + 1).cast("int"), length.cast("int"))
    return joined.filter(length > 0).select(
        "doc_id", slice_start.alias("start"), length.alias("n_tokens"), ids.alias("ids")
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``documents`` and ``tokens`` counts and the ``first_token`` offset of each non-empty ``shard``."""
    return spark.read.schema(_MANIFEST_SCHEMA).orc(f"{path}/manifest")


def with_packed_ids(df: DataFrame) -> DataFrame:
    """Convert ``ids`` to binary little-endian uint32 values, the format that data loaders memory-map."""
    return df.withColumn("ids", map_column(pack_ids, "ids", "binary"))


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards")
