"""Seeded, portable hashes for reproducible sampling and synthetic values.

The hash is the first eight hex digits of MD5 over ``seed:salt:key``, read as an
unsigned 32-bit number. It depends on nothing but its inputs (not on partitioning
or file layout), so reruns, retries and other engines give the same values. Each
use passes its own salt, so e.g. the train/test split is independent of the
synthetic ingest times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def _hash32(seed: int | str, salt: str, key: Column) -> Column:
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def seeded_unit(seed: int | str, salt: str, key: Column | str) -> Column:
    """A uniform double in ``[0, 1)`` determined by seed, salt and key."""
    k = F.col(key) if isinstance(key, str) else key
    return _hash32(seed, salt, k) / F.lit(_TWO_32)


def seeded_bucket(seed: int | str, salt: str, key: Column | str, buckets: int) -> Column:
    """A uniform integer in ``[0, buckets)`` determined by seed, salt and key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(_hash32(seed, salt, k), F.lit(buckets))
