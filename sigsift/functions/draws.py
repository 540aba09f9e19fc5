"""Deterministic per-key draws for reproducible splits.

A draw computed from the key alone does not depend on row order, repeats or
partitioning, so every executor, every retry and every later run assigns a key the
same way. Both functions are built-in expressions with no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2**32)
_TWO_53 = 2**53


def keyed_uniform(key: Column | str, salt: str) -> Column:
    """Uniform draw in [0, 1) from the key's decimal text and a salt.

    The first 8 hex digits of ``md5('<key>:<salt>')``, read as an unsigned 32-bit
    integer and divided by 2^32. The rule is portable: any SQL engine with ``md5``
    reproduces it exactly.
    """
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(k.cast("string"), F.lit(f":{salt}"))
    prefix = F.substring(F.md5(text), 1, 8)
    return F.conv(prefix, 16, 10).cast("double") / F.lit(_TWO_32)


def hash_uniform(key: Column | str, seed: int) -> Column:
    """Uniform draw in [0, 1) from a 64-bit hash of the key and a seed.

    Cheaper than ``keyed_uniform``; use it where the assignment only has to be
    seeded and reproducible, not portable to other engines.
    """
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(k, F.lit(seed))
    return F.pmod(h, F.lit(_TWO_53)).cast("double") / F.lit(float(_TWO_53))
