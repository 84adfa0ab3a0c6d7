"""Deterministic pseudo-random values derived only from a seed and a row's key.

Unlike ``rand``, the values are stable across task retries, repartitioning and added rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, substring

from regiocast.functions.text import strip


def key_digest(seed: int, keys: Sequence[str]) -> Column:
    """Return the MD5 hex digest of the seed and the trimmed key values, joined by ``|``."""
    key_values = [strip(col(key).cast("string")) for key in keys]
    return md5(concat_ws("|", lit(str(seed)), *key_values))


def key_random_int(seed: int, keys: Sequence[str]) -> Column:
    """Return a uniform integer in [0, 2**32) from the first 8 hex digits of :func:`key_digest`."""
    return conv(substring(key_digest(seed, keys), 1, 8), 16, 10).cast("bigint")
