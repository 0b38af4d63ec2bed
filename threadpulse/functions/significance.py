"""Significance testing for the difference between two proportions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadpulse.functions.arrays import bind


def fisher_exact(
    successes_a: Column, size_a: Column, successes_b: Column, size_b: Column
) -> Column:
    """Compute the two-sided p-value of Fisher's exact test: twice the smaller tail, capped at 1.

    Hypergeometric probabilities are computed by recurrence, from the mode outwards. This avoids
    factorials and only visits terms large enough to represent as a double, so the cost grows with
    the square root of the counts.
    """
    total = successes_a + successes_b
    mode = F.floor((size_a + 1) / (size_a + size_b + 2) * (total + 1))
    max_steps = F.ceil(20 * F.sqrt(size_a))

    def build_accumulator(
        count: Column, prob: Column, below: Column, at: Column, above: Column
    ) -> Column:
        return F.struct(
            prob.alias("chance"),
            (below + F.when(count < successes_a, prob).otherwise(0)).alias("below"),
            (at + F.when(count == successes_a, prob).otherwise(0)).alias("at"),
            (above + F.when(count > successes_a, prob).otherwise(0)).alias("above"),
        )

    def pmf_ratio(count: Column) -> Column:
        """Return ``P(count) / P(count - 1)`` for the number of successes in the first sample."""
        return (
            (size_a - count + 1)
            / count
            * (total - count + 1)
            / (size_b - total + count)
        )

    def step(acc: Column, count: Column) -> Column:
        prev_prob = F.when(count == mode - 1, 1.0).otherwise(acc.chance)
        prob = F.when(count > mode, prev_prob * pmf_ratio(count)).when(
            count < mode, prev_prob / pmf_ratio(count + 1)
        )
        return build_accumulator(
            count, prob.otherwise(1.0), acc.below, acc.at, acc.above
        )

    def compute_p_value(acc: Column) -> Column:
        tail = (F.least(acc.below, acc.above) + acc.at) / (
            acc.below + acc.at + acc.above
        )
        return F.least(2 * tail, F.lit(1.0))

    ascending = F.sequence(mode, F.least(size_a, total, mode + max_steps))
    descending = F.sequence(
        mode, F.greatest(F.lit(0), total - size_b, mode - max_steps)
    )
    counts = F.concat(
        ascending, bind(descending, lambda seq: F.slice(seq, 2, F.size(seq)))
    )
    return F.aggregate(
        counts, build_accumulator(mode, *[F.lit(0.0)] * 4), step, compute_p_value
    )
