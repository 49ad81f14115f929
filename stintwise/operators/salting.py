"""Salted many-to-one join for skewed keys when neither side is small enough to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

NUM_SALTS = 32


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join on ``key``, salted into ``NUM_SALTS`` buckets by a hash of ``spread_by``."""
    salted_df = skewed_df.withColumn("_salt", pmod(F.hash(spread_by), lit(NUM_SALTS)))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"]).drop("_salt")
