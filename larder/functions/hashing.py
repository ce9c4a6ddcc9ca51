"""Seeded hashing shared by every job that needs a reproducible pseudo-random choice."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_hash(tag: str | Column, key: Column) -> Column:
    """First 32 bits of MD5("<tag>:<key>") as an unsigned integer (bigint).

    The key is written in decimal. The value is the same in any engine that has MD5,
    so a page picked for a request can be checked or reproduced outside Spark.
    """
    tag_col = F.lit(tag) if isinstance(tag, str) else tag
    digest = F.md5(F.concat(tag_col, F.lit(":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
