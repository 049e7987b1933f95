"""Text masking and normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_secret(secret: str, salt: str | None = None) -> Column:
    """Return the hex MD5 hash of a string column, or of ``salt:secret`` given a salt column. Nulls are preserved.

    The hash is deterministic, so consumers can count and join on it without seeing the plaintext.
    """
    return F.md5(
        F.concat(F.col(salt), F.lit(":"), F.col(secret)) if salt else F.col(secret)
    )


def normalise_endpoint(path: str) -> Column:
    """Strip the query string from an API path and replace every all-digit segment with ``{id}``."""
    return F.regexp_replace(
        F.substring_index(path, "?", 1), r"(?<![^/])[0-9]++(?![^/])", "{id}"
    )
