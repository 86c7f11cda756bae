"""Feature drift between two marts.

Drift is measured by the population stability index (PSI): the sum over bins of (q - p) * ln(q / p),
where p and q are a bin's shares of the earlier and later accounts. Only bin counts are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.features import CATEGORY_FEATURES, FLAG_FEATURES, NUMERIC_FEATURES
from uptake.operators.order_statistics import bucketize_columns, values_at_ranks
from uptake.operators.reshape import explode_records, constant_rows, union_all

# Standard credit scoring PSI thresholds: inclusive lower bounds for "watch" and "shifted".
WATCH, SHIFTED = 0.1, 0.25
# Count substituted for a bin that is empty in only one mart, to keep the PSI finite.
EMPTY_BIN_PSEUDOCOUNT = 0.5


def feature_drift(
    earlier: DataFrame,
    later: DataFrame,
    numbers: Sequence[str] = NUMERIC_FEATURES,
    categories: Sequence[str] = (*CATEGORY_FEATURES, *FLAG_FEATURES),
    bins: int = 10,
) -> DataFrame:
    """Compute each feature's `stability_index`, `verdict` and null rate in both marts.

    Numeric features are binned at the exact quantiles of `earlier`, with inclusive upper edges.
    Each category gets its own bin, as does null. If either mart is empty, the PSI and verdict are
    null. Both marts are scanned several times, and numeric features must not contain NaN.
    """
    if bins < 2:
        raise ValueError("a distribution needs at least two bins")
    edges = values_at_ranks(
        earlier, numbers, lambda n: [-(-n * k // bins) for k in range(1, bins)]
    )
    edges = {name: sorted(set(values) - {None}) for name, values in edges.items()}

    feature_rows = [[name] for name in (*numbers, *categories)]
    counts_df = (
        union_all(
            [
                _bin_counts(earlier, edges, categories).withColumnRenamed(
                    "count", "earlier"
                ),
                _bin_counts(later, edges, categories).withColumnRenamed(
                    "count", "later"
                ),
                constant_rows(later.sparkSession, feature_rows, "feature string"),
            ]
        )
        .groupBy("feature", "bin")
        .agg(
            *[
                F.zeroifnull(F.sum(period)).alias(period)
                for period in ("earlier", "later")
            ]
        )
    )

    totals = {"earlier": earlier.count(), "later": later.count()}
    p, q = (
        F.try_divide(
            F.greatest(period, F.lit(EMPTY_BIN_PSEUDOCOUNT)), F.lit(totals[period])
        )
        for period in totals
    )
    psi_term = F.when(F.col("earlier") + F.col("later") > 0, (q - p) * F.log(q / p))
    null_shares = [
        F.try_divide(F.sum(F.when(F.isnull("bin"), F.col(period))), F.lit(total)).alias(
            f"{period}_null_share"
        )
        for period, total in totals.items()
    ]
    psi = F.col("stability_index")
    verdict = F.when(psi < WATCH, "stable").when(psi < SHIFTED, "watch")
    return (
        counts_df.groupBy("feature")
        .agg(F.sum(psi_term).alias("stability_index"), *null_shares)
        .withColumn("verdict", verdict.when(psi >= SHIFTED, "shifted"))
    )


def _bin_counts(
    mart: DataFrame, edges: Mapping[str, Sequence[float]], categories: Sequence[str]
) -> DataFrame:
    """Count accounts per `feature` and `bin`."""
    edges = {name: values for name, values in edges.items() if name not in categories}
    bin_idx = F.when(F.col("place") >= 0, F.floor(F.col("place") / 2))
    feature = F.get(F.lit(list(edges)), "column").alias("feature")
    count_dfs = [
        unpivoted.groupBy("column", bin_idx.alias("bin"))
        .count()
        .select(feature, F.col("bin").cast("string"), "count")
        for unpivoted in bucketize_columns(mart, edges)
    ]
    if categories:
        unpivoted = explode_records(
            {"feature": name, "bin": F.col(name).cast("string")} for name in categories
        )
        count_dfs.append(mart.select(unpivoted).groupBy("feature", "bin").count())
    return union_all(count_dfs)
