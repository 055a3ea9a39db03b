"""Keyed, partition-independent pseudo-random numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_bucket(salt: str, key: Column | str, modulus: int = 1000) -> Column:
    """Bucket of ``md5('<salt>:<key>')``: first 8 hex digits as an integer, mod n.

    The same key and salt always give the same bucket, on any engine and any
    partitioning, so test data built from it is repeatable.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(modulus)
