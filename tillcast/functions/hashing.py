"""Deterministic fingerprints and pseudorandom values based only on row content, independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def fingerprint(*values: Column | str) -> list[Column]:
    """Return a 128-bit hash as two columns. The collision probability across a trillion distinct rows is 1 in 10^15.

    Spark's hash skips nulls, so the fingerprint alone does not distinguish ``(null, 1)`` from ``(1, null)``.
    """
    return [xxhash64(lit(seed), *values).alias(f"_hash{seed}") for seed in (0, 1)]


def hash_uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Hash a key and seed to a deterministic uniform value in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), key), 11) / float(2**53)
