"""Deterministic pseudo-random values derived from row keys.

``rand(seed)`` depends on how rows are partitioned, so a retried task could produce different values.
Hashing the seed, a salt and the row key gives the same value on any cluster, and
independent values for different salts.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def seeded_hash(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Hash the seed, salt and key columns to a uniformly distributed 64-bit integer."""
    return xxhash64(lit(f"{seed}:{salt}"), *key_columns)


def uniform(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, salt, *key_columns), 11) * 2.0**-53
