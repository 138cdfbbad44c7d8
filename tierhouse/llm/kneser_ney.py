"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998), estimated and queried with joins.

Symbols are bytes, and each n-gram is packed into an integer with the predicted byte in the lowest
position. Its context is therefore ``gram >> 8``, and its lower-order suffixes are its low bytes.
Multiple models can share one table, keyed by the ``model`` column. The n-gram tables are never
collected to the driver and do not need to fit on one machine.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.scratch import stage, stage_and_release
from tierhouse.sources import literal_rows

SYMBOLS = 256
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]


@dataclass(frozen=True)
class KneserNey:
    """Fitted Kneser-Ney models, with one ``contexts`` row per ``model``, order ``n`` and ``context``.

    The ``shares`` column maps each symbol observed after the context to its discounted probability.
    ``backoff`` is the probability mass reserved for the next lower order.
    """

    contexts: DataFrame
    order: int

    def probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Add ``probability`` to distinct (``model``, ``gram``) rows. Each join key has at most 256 rows."""
        return self._interpolate(ngrams, self.order)

    def _interpolate(self, ngrams: DataFrame, n: int) -> DataFrame:
        if n == 1:
            df = ngrams.withColumn("lower", F.lit(1 / SYMBOLS))
        else:
            suffixes = ngrams.select(
                "model", _ngram_suffix(F.lit(n - 1)).alias("gram")
            ).distinct()
            lower_order = self._interpolate(suffixes, n - 1).toDF(
                "model", "shorter", "lower"
            )
            df = ngrams.withColumn("shorter", _ngram_suffix(F.lit(n - 1))).join(
                lower_order, ["model", "shorter"], "left"
            )
        df = df.withColumn("context", F.shiftright("gram", 8))
        df = df.join(
            self.contexts.filter(F.col("n") == n), ["model", "context"], "left"
        )
        probability_sql = "coalesce(try_element_at(shares, gram & 255), 0) + coalesce(backoff, 1) * lower"
        return df.select("model", "gram", F.expr(probability_sql).alias("probability"))


def estimate_kneser_ney(counts: DataFrame, order: int) -> KneserNey:
    """Fit models from partial counts (``model``, ``gram``, ``count``) of n-grams of the given order."""
    spark = counts.sparkSession
    with stage_and_release(
        counts.groupBy("model", "gram").agg(F.sum("count").alias("count"))
    ) as totals:
        all_orders = totals.rows.withColumn("n", F.lit(order)).unionByName(
            _continuation_counts(totals.rows, order)
        )
        adjusted_counts = stage(all_orders)
    with adjusted_counts:
        count_of_counts = F.array(
            *(F.count_if(F.col("count") == k) for k in (1, 2, 3, 4))
        )
        histograms = (
            adjusted_counts.rows.groupBy("model", "n").agg(count_of_counts).collect()
        )
        discount_rows = [
            (model, n, estimate_discounts(histogram))
            for model, n, histogram in histograms
        ]
        discounts = F.broadcast(
            literal_rows(
                spark, discount_rows, "model int, n int, discounts array<double>"
            )
        )
        df = adjusted_counts.rows.join(discounts, ["model", "n"])
        df = df.withColumn("discount", F.expr("discounts[int(least(count, 3)) - 1]"))
        contexts = df.groupBy(
            "model", "n", F.shiftright("gram", 8).alias("context")
        ).agg(
            F.expr(
                "map_from_entries(collect_list(struct(gram & 255, count - discount))) AS kept"
            ),
            F.expr("sum(count) AS total"),
            F.expr("sum(discount) / sum(count) AS backoff"),
        )
        shares = F.expr(
            "transform_values(kept, (symbol, mass) -> mass / total) AS shares"
        )
        return KneserNey(
            stage(contexts.select("model", "n", "context", shares, "backoff")).rows,
            order,
        )


def estimate_discounts(count_of_counts: Sequence[int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams that occur 1 to 4 times.

    Falls back to fixed discounts when there is too little data for meaningful estimates.
    """
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    estimates = [
        k - (k + 1) * ratio * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _continuation_counts(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Count the distinct symbols that precede each lower-order n-gram."""
    df = ngram_counts.withColumn(
        "n", F.explode(F.lit(list(range(1, order))).cast("array<int>"))
    )
    left_extensions = df.select(
        "model", "n", _ngram_suffix(F.col("n") + 1).alias("gram")
    ).distinct()
    return left_extensions.groupBy(
        "model", "n", _ngram_suffix(F.col("n")).alias("gram")
    ).count()


def _ngram_suffix(length: Column) -> Column:
    return F.col("gram").bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), 8 * length) - 1
    )
