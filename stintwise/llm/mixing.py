"""Temperature-based source mixing, using only DataFrame operations.

A source's weight is its share of all tokens raised to an exponent and then normalised: 1 keeps the
natural distribution and 0 makes it uniform. Bisection finds the exponent that reaches a target
entropy, or the nearest one at which no source exceeds the epoch limit. Each source then fills its
share of the token budget with blocks of its documents, using a new permutation for every epoch.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from stintwise.llm.documents import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    text_or_empty,
)
from stintwise.llm.stages import StagingWorkspace
from stintwise.sources.scratch import checkpointed

# Each pass over the sources evaluates every possible midpoint of the next eight bisection steps.
_STEPS_PER_PASS = 256
_PASSES = 3


@dataclass(frozen=True)
class MixTarget:
    """Target distribution and size of a data mix.

    ``evenness`` sets the target entropy, from 0 (natural distribution) to 1 (uniform weights).
    ``budget`` is the size of the mix as a multiple of the corpus. ``max_epochs`` limits how often
    a source is read, and takes precedence over the target entropy.
    """

    evenness: float = 0.75
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.evenness <= 1:
            raise ValueError("evenness must be between 0 and 1.")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("budget must be positive and no larger than max_epochs.")


def word_token_count() -> Column:
    """Count the words in ``text``, plus one end-of-document token."""
    return regexp_count(text_or_empty(), lit(r"\S+")).cast("long") + 1


def mix_sources(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Build the mix, with one row per document for each epoch in which it is sampled.

    ``token_count`` is the document length and defaults to ``word_token_count``; nulls and values
    below 1 count as 1. Adds ``n_tokens``, ``epoch`` (zero-based), ``source_weight``, ``exponent``
    and ``progress``, the fraction of the source's budget used before the row. Sorting by
    ``progress`` interleaves the sources according to their weights. Each source deviates from its
    budget by at most half a document.

    A null source is treated as its own source. Null and empty texts have one token, and long texts
    are never truncated. Duplicate rows are separate documents, and ids may be null. Other columns
    are preserved unless an added column has the same name. Empty input produces no rows.
    """
    rows = documents.select(
        *alias_passthrough_columns(documents),
        to_json(struct("source")).alias("origin"),
        xxhash64(lit(target.seed), "doc_id", "text").alias("draw"),
        greatest(
            word_token_count() if token_count is None else token_count, lit(1)
        ).alias("n_tokens"),
    )
    total_tokens = F.sum("n_tokens").alias("tokens")
    with StagingWorkspace(documents.sparkSession) as stages:
        doc_lengths = stages.keep(rows.select("origin", "draw", "n_tokens"))
        sources = stages.keep(
            doc_lengths.groupBy("origin").agg(total_tokens, count("*").alias("rows"))
        )
        # Using sqrt(rows) blocks keeps window partitions small both across and within blocks.
        num_blocks = math.isqrt(sources.agg(F.max("rows")).first()[0] or 1)
        block = pmod("draw", lit(num_blocks))
        blocks = doc_lengths.groupBy("origin", block.alias("block")).agg(total_tokens)
        schedule = checkpointed(
            _schedule_blocks(
                blocks, compute_source_weights(sources, target), target.seed
            )
        )

    block_window = Window.partitionBy("origin", "block").orderBy("draw")
    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    token_offset = col("block_start") + col("in_block")
    mixed = (
        rows.withColumn("block", block)
        .join(schedule, ["origin", "block"])
        .withColumn(
            "in_block", F.sum("n_tokens").over(cumulative_window) - col("n_tokens")
        )
        .select("*", inline("visits"))
        .where(token_offset + col("n_tokens") / 2 < col("budget"))
        .withColumn("progress", token_offset / col("budget"))
    )
    return restore_passthrough_columns(
        mixed, "n_tokens", "epoch", "source_weight", "exponent", "progress"
    )


def compute_source_weights(sources: DataFrame, target: MixTarget) -> DataFrame:
    """Add ``exponent``, ``source_weight`` and ``budget`` to sources with positive ``tokens``."""
    total_tokens, num_sources = sources.agg(F.sum("tokens"), count("*")).first()
    share = col("tokens") / (total_tokens or 1)
    exponent, norm = _bisect_exponent(
        sources.select(share.alias("share")), num_sources, target
    )
    weight = F.pow(share, exponent) / norm
    budget = weight * (total_tokens or 0) * target.budget
    return sources.withColumns(
        {"exponent": lit(exponent), "source_weight": weight, "budget": budget}
    )


def _bisect_exponent(
    shares: DataFrame, num_sources: int, target: MixTarget
) -> tuple[float, float]:
    """Return the smallest exponent within the entropy and epoch limits, and its normalising constant.

    Both the entropy and the smallest source's epoch count decrease as the exponent increases.
    """
    if num_sources < 2:
        return 1.0, 1.0
    (best,) = _evaluate_exponents(shares, 0.0, 1.0, 1)
    target_entropy = best.entropy + target.evenness * (
        math.log(num_sources) - best.entropy
    )
    interval_width = 1.0
    for _ in range(_PASSES):
        candidates = _evaluate_exponents(
            shares, best.exponent - interval_width, best.exponent, _STEPS_PER_PASS
        )
        feasible = (
            candidate
            for candidate in candidates
            if candidate.entropy <= target_entropy
            and candidate.boost * target.budget <= target.max_epochs
        )
        best = next(feasible, best)
        interval_width /= _STEPS_PER_PASS
    return best.exponent, best.norm


def _evaluate_exponents(
    shares: DataFrame, low: float, high: float, steps: int
) -> list[Row]:
    """Compute entropy and maximum weight/share ratio at evenly spaced exponents in ``(low, high]``."""
    raw_weight = F.pow("share", "exponent")
    norm = F.sum(raw_weight)
    candidates = (
        shares.withColumn("step", explode(sequence(lit(1), lit(steps))))
        .withColumn("exponent", low + col("step") * ((high - low) / steps))
        .groupBy("exponent")
        .agg(
            norm.alias("norm"),
            (log(norm) - F.sum(raw_weight * log(raw_weight)) / norm).alias("entropy"),
            (F.max(raw_weight / col("share")) / norm).alias("boost"),
        )
    )
    return sorted(candidates.collect())


def _schedule_blocks(blocks: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """Compute each block's ``visits``: the epochs that read it and its starting token offset in each."""
    source_budgets = weights.withColumnRenamed("tokens", "epoch_tokens")
    last_epoch = floor(col("budget") / col("epoch_tokens")).cast("int")
    epoch_window = Window.partitionBy("origin", "epoch").orderBy(
        xxhash64(lit(seed), "origin", "epoch", "block"), "block"
    )
    offset_in_epoch = F.sum("tokens").over(epoch_window) - col("tokens")
    return (
        blocks.join(source_budgets, "origin")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("block_start", col("epoch") * col("epoch_tokens") + offset_in_epoch)
        .where(col("block_start") < col("budget"))
        .groupBy("origin", "block", "source_weight", "exponent", "budget")
        .agg(collect_list(struct("epoch", "block_start")).alias("visits"))
    )
