"""Train/test splits and cross-validation folds.

A row's assignment depends only on its key, so it needs no shuffle and is deterministic across runs, clusters and
task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, floor, when

from tillcast.functions.hashing import hash_uniform
from tillcast.schema import SEED

TRAIN, TEST = "train", "test"


def with_split(df: DataFrame, is_test: Column) -> DataFrame:
    """Add the split column ``side``, set to test where ``is_test`` is true and train otherwise."""
    return df.withColumn("side", when(is_test, TEST).otherwise(TRAIN))


def holdout_split(df: DataFrame, key: str, modulus: int = 5) -> DataFrame:
    """Add ``side``, assigning keys divisible by ``modulus`` to the test set. Other tools can reproduce this split."""
    return with_split(df, col(key) % modulus == 0)


def random_split(
    df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``side``, assigning rows to train or test by a seeded hash of the key."""
    return with_split(df, hash_uniform(key, seed, "side") < test_fraction)


def random_folds(
    df: DataFrame, key: str, num_folds: int = 3, seed: int = SEED
) -> DataFrame:
    """Add a 0-based ``fold`` from a seeded hash of the key, independent of the train/test split."""
    return df.withColumn(
        "fold", floor(hash_uniform(key, seed, "fold") * num_folds).cast("int")
    )


def get_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets of a DataFrame with a ``side`` column."""
    return df.filter(col("side") == TRAIN), df.filter(col("side") == TEST)


def count_split_rows(df: DataFrame) -> DataFrame:
    """Return a single row with the train, test and total row counts."""
    return df.agg(
        count_if(col("side") == TRAIN).alias("train_rows"),
        count_if(col("side") == TEST).alias("test_rows"),
        count("*").alias("total_rows"),
    )
