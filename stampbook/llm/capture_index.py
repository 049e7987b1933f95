"""A two-level URL index over the captures in a web archive.

Captures are sorted by a SURT-style key with reversed host labels, so pages from the same host and hosts from the same
domain are contiguous. The sorted CDXJ lines are split into gzip *blocks*, and a sparse *block index* stores each
block's first key, last key and byte range. A lookup binary-searches the block index and reads only matching blocks.

Both levels are range-partitioned into shards, one per write task. A manifest table with one row per shard is
committed last and lists the valid shards.
"""

import gzip
import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from hashlib import sha1
from itertools import islice
from operator import itemgetter
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.llm.tasks import map_batches, map_column, materialise
from stampbook.llm.warc import CAPTURE_SCHEMA, ArchiveFolder, encode_target_uri
from stampbook.operators.joins import lookup_join
from stampbook.sinks.files import Location
from stampbook.sinks.work import scratch_folder

MAX_SHARDS = 50_000
"""Together with ``MAX_KEY_LENGTH``, limits the size of the shard manifest sent to every lookup task."""

MAX_KEY_LENGTH = 512
"""Longer keys are truncated to this many characters and suffixed with a hash of the full key."""

Match = Literal["exact", "prefix", "host", "domain"]

_URL_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?(?P<host>[^/?#]*?)\.?(?P<port>:[0-9]+)?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}
_INDEX_SCHEMA = (
    f"{CAPTURE_SCHEMA}, original struct<file: string, offset: long, length: long>"
)
_SHARD_SCHEMA = "first string, last string, shard string"
_BLOCK_SCHEMA = "low string, high string, shard string, offset long, length long"
# Keys are printable ASCII without spaces, so these sentinels sort before and after every valid key character.
_BEFORE_ALL, _AFTER_ALL = " ", "\x7f"


def url_key(url: str | None) -> str:
    """The sort key of a URL: ``https://www.Example.com:443/a/?y=2&x=1#top`` gives ``com,example)/a?x=1&y=2``.

    Scheme, user, default port, a leading ``www``, a trailing slash, the fragment, the order of the query's parameters
    and case make no difference. Any text has a key, and null has that of ``about:blank``.
    """
    parts = _URL_PATTERN.fullmatch(encode_target_uri(url).lower())
    host = ",".join(reversed(parts["host"].removeprefix("www.").split(".")))
    port = (
        parts["port"] if parts["port"] != _DEFAULT_PORTS.get(parts["scheme"]) else None
    )
    query = "?" + "&".join(sorted(parts["query"].split("&"))) if parts["query"] else ""
    key = f"{host}{port or ''}){(parts['path'] or '').rstrip('/') or '/'}{query}"
    return (
        key
        if len(key) <= MAX_KEY_LENGTH
        else key[:MAX_KEY_LENGTH] + sha1(key.encode()).hexdigest()
    )


def build_index(
    captures: DataFrame, path: str, block_lines: int = 1000, shards: int | None = None
) -> None:
    """Index the ``captures`` of the archive at ``path``, which must not have an index yet.

    Revisit entries also store the location of the original response. ``shards`` defaults to the session's number of
    shuffle partitions. Captures of one URL may span any number of blocks and shards. Empty input gives an empty index.
    """
    spark = captures.sparkSession
    location = F.struct("file", "offset", "length")
    shards = min(
        shards or int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_SHARDS
    )
    responses = captures.filter("refers_to IS NULL")
    revisits = captures.filter("refers_to IS NOT NULL")
    originals = responses.groupBy("digest", F.col("page_id").alias("refers_to")).agg(
        F.min(location).alias("original")
    )
    resolved = lookup_join(revisits, originals, ["digest", "refers_to"]).unionByName(
        responses, allowMissingColumns=True
    )
    key = map_column(
        lambda urls: pa.array(map(url_key, urls.to_pylist())), "url", "string"
    )
    line = F.concat_ws(
        " ",
        key,
        F.regexp_replace("date", "[^0-9]", ""),
        F.to_json(F.struct(*resolved.columns)),
    )
    with scratch_folder(spark, "index") as scratch:
        lines = materialise(resolved.select(line.alias("line")), scratch)
        sorted_lines = lines.repartitionByRange(shards, "line").sortWithinPartitions(
            "line"
        )
        write_shard = partial(_write_shard, Location(spark, path).uri, block_lines)
        map_batches(write_shard, sorted_lines, _SHARD_SCHEMA).write.parquet(
            f"{path}/shards"
        )


def find_captures(urls: DataFrame, path: str, match: Match = "exact") -> DataFrame:
    """Return each indexed capture that matches any ``url`` once, in the format expected by ``read_records``.

    ``match`` is ``exact`` (same key), ``prefix`` (key prefix), ``host`` (same host and port) or ``domain`` (the host
    and its subdomains). Input URLs are deduplicated, and a null URL matches pages that have no URL.
    """
    spark = urls.sparkSession
    uri = Location(spark, path).uri
    shards = sorted(
        map(tuple, spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards").collect())
    )
    key_ranges = urls.select(
        map_column(
            partial(_key_ranges, match),
            "url",
            "array<struct<low: string, high: string>>",
        )
    )
    # Sort so that adjacent keys reuse a cached block index, and keys in the same block share one range read.
    key_ranges = (
        key_ranges.toDF("ranges").select(F.inline("ranges")).distinct().orderBy("low")
    )
    blocks = map_batches(partial(_find_blocks, uri, shards), key_ranges, _BLOCK_SCHEMA)
    by_block = blocks.repartition("shard", "offset").sortWithinPartitions(
        "shard", "offset", "low"
    )
    lines = map_batches(partial(_read_lines, uri), by_block, "json string")
    return lines.select(F.from_json("json", _INDEX_SCHEMA).alias("capture")).select(
        "capture.*"
    )


def _write_shard(
    uri: str, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = _batched(
        (line for batch in batches for line in batch["line"].to_pylist()), block_lines
    )
    if not (block := next(blocks, None)):
        return
    folder, block_index = ArchiveFolder(uri), []
    shard = folder.new_name("index")
    with folder.create(f"{shard}.cdxj.gz") as stream:
        while block:
            member = gzip.compress(
                "".join(f"{line}\n" for line in block).encode(), 6, mtime=0
            )
            block_index.append(
                (
                    _parse_key(block[0]),
                    _parse_key(block[-1]),
                    stream.tell(),
                    stream.write(member),
                )
            )
            block = next(blocks, None)
    with folder.create(f"{shard}.idx") as stream:
        stream.write(
            "".join("\t".join(map(str, entry)) + "\n" for entry in block_index).encode()
        )
    yield pa.record_batch(
        {"first": [block_index[0][0]], "last": [block_index[-1][1]], "shard": [shard]}
    )


def _key_ranges(match: Match, urls: pa.Array) -> pa.Array:
    def get_ranges(key: str) -> list[tuple[str, str]]:
        if match == "exact":
            return [(key, key + _BEFORE_ALL)]
        host = key.partition(")")[0]
        prefixes = {
            "prefix": [key[:MAX_KEY_LENGTH]],
            "host": [f"{host})"],
            "domain": [host + sep for sep in "),:"],
        }
        return [(prefix, prefix + _AFTER_ALL) for prefix in prefixes[match]]

    arrow_type = pa.list_(pa.struct({"low": pa.string(), "high": pa.string()}))
    return pa.array([get_ranges(url_key(url)) for url in urls.to_pylist()], arrow_type)


def _find_overlapping(
    entries: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Binary-search sorted ``(first_key, last_key, ...)`` entries for those that overlap ``[low, high)``."""
    return entries[
        bisect_left(entries, low, key=itemgetter(1)) : bisect_left(
            entries, high, key=itemgetter(0)
        )
    ]


def _find_blocks(
    uri: str, shards: list[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = ArchiveFolder(uri)

    @lru_cache(maxsize=4)
    def read_block_index(shard: str) -> list[list[str]]:
        return [
            line.split("\t")
            for line in folder.read(f"{shard}.idx").decode().splitlines()
        ]

    blocks = (
        key_range | {"shard": shard, "offset": int(offset), "length": int(length)}
        for batch in batches
        for key_range in batch.to_pylist()
        for _, _, shard in _find_overlapping(shards, **key_range)
        for _, _, offset, length in _find_overlapping(
            read_block_index(shard), **key_range
        )
    )
    return map(pa.RecordBatch.from_pylist, _batched(blocks, 10_000))


def _read_lines(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = ArchiveFolder(uri)

    def iter_matches() -> Iterator[str]:
        current_block, lines, cursor = None, [], 0
        for lookup in (row for batch in batches for row in batch.to_pylist()):
            block = (f"{lookup['shard']}.cdxj.gz", lookup["offset"], lookup["length"])
            if block != current_block:
                current_block, lines, cursor = (
                    block,
                    folder.read_member(*block).decode().splitlines(),
                    0,
                )
            start, end = (
                bisect_left(lines, lookup[bound], cursor, key=_parse_key)
                for bound in ("low", "high")
            )
            yield from (line.split(" ", 2)[2] for line in lines[start:end])
            cursor = end

    return (
        pa.record_batch({"json": chunk}) for chunk in _batched(iter_matches(), 10_000)
    )


def _parse_key(line: str) -> str:
    return line.partition(" ")[0]


def _batched(values: Iterable, size: int) -> Iterator[list]:
    iterator = iter(values)
    return iter(lambda: list(islice(iterator, size)), [])
