"""Substring join that uses an n-gram index to avoid comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    flatten,
    lit,
    sequence,
    substring,
    transform,
)

MAX_NGRAM_LENGTH = 5


def join_on_substring(
    needle_df: DataFrame,
    haystack_df: DataFrame,
    key: Sequence[str],
    *,
    needle: str,
    haystack: str
) -> DataFrame:
    """Join rows on ``key`` where ``haystack`` contains ``needle`` as a literal substring.

    Each haystack is indexed by all its n-grams of up to ``MAX_NGRAM_LENGTH`` code points. Needles
    join to the index on their prefix, and each candidate is then checked against the full needle,
    so the result is exact and contains each pair once. Null and empty strings never match.
    """
    prefix_df = needle_df.withColumn("_anchor", substring(needle, 1, MAX_NGRAM_LENGTH))
    ngram_df = haystack_df.where(F.length(haystack) > 0).withColumn(
        "_anchor", explode(_char_ngrams(col(haystack)))
    )
    return (
        prefix_df.join(ngram_df, [*key, "_anchor"])
        .where(col(haystack).contains(col(needle)))
        .drop("_anchor")
    )


def _char_ngrams(text: Column) -> Column:
    def ngrams_at(position: Column) -> Column:
        lengths = range(1, MAX_NGRAM_LENGTH + 1)
        return array(*(substring(text, position, length) for length in lengths))

    positions = sequence(lit(1), F.length(text))
    return array_distinct(flatten(transform(positions, ngrams_at)))
