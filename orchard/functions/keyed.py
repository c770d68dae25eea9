"""Repeatable pseudo-random numbers keyed by row identity.

``randomSplit`` and ``rand`` depend on how rows are partitioned, so a re-run on a different
cluster layout would pick different rows. Here a row's draw is a hash of the seed and the
row's key columns: the first 32 bits of ``md5('seed:k1:k2:...')`` divided by 2^32. It is the
same under any partitioning, order or re-run, and can be reproduced in plain SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def keyed_uniform(seed: int | str, keys: Sequence[Column | str]) -> Column:
    """A double in [0, 1) that depends only on the seed and the key values."""
    parts = [F.lit(str(seed))] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_POW_32)


def keyed_uniform_sql(seed: int | str, keys: Sequence[str]) -> str:
    """The same draw written as DuckDB SQL, for checking results outside Spark."""
    joined = ", ".join([f"'{seed}'"] + list(keys))
    return f"(('0x' || substr(md5(concat_ws(':', {joined})), 1, 8))::BIGINT / {_TWO_POW_32})"
