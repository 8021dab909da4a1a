"""Lookup joins on potentially skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 10_000
MAX_SALTED_KEYS = 100_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join `df` to a `lookup` with one row per key, salting hot keys to balance tasks.

    Rows with a hot key are salted by the hash of `salt_by`, and the lookup row is replicated for
    each salt value. Only the `MAX_SALTED_KEYS` most frequent keys are broadcast for salting; the
    rest are joined unsalted. The keys of `df` are scanned twice.
    """
    hot_keys = F.broadcast(
        df.groupBy(key)
        .agg(F.ceil(F.count("*") / rows_per_slice).alias("slices"))
        .filter(F.col("slices") > 1)
        .orderBy(F.desc("slices"), key)
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = F.coalesce("slices", F.lit(1))
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "slice", F.pmod(F.xxhash64(salt_by), n_salts)
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn("slice", all_salts)
    return (
        salted.drop("slices")
        .join(replicated.drop("slices"), [key, "slice"], how)
        .drop("slice")
    )


def with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add `family`: the connected component root of each `node`, or the node itself if isolated."""
    joined = df.join(roots, "node", "left")
    return joined.withColumn("family", F.coalesce("root", "node")).drop("root")
