"""Model features of the anomaly scorer.

Global spreads (a standard deviation, means) come from one aggregate each
and enter the row expressions as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.functions import amount_bucket_enc, hour_risk_score

EPSILON = 1e-9
FALLBACK_FEATURE = "amount_z_fallback"
KEPT_SUFFIX = "__kept"


class NoFeatureError(ValueError):
    """The table has none of the columns any model feature needs."""


@dataclass(frozen=True)
class Spread:
    """Statistics of a whole table that its features refer to; None where undefined."""

    category_sd: float | None = None
    amount_mean: float | None = None
    amount_sd: float | None = None


def measure_spread(clean: DataFrame) -> Spread:
    """The spread of category means and of amounts, as far as the columns exist."""
    wanted = {
        "category_sd": ("merchant_avg_amount", F.stddev_samp),
        "amount_mean": ("amount", F.avg),
        "amount_sd": ("amount", F.stddev_samp),
    }
    found = [measure(column).alias(name) for name, (column, measure) in wanted.items() if column in clean.columns]
    return Spread(**clean.agg(*found).first().asDict()) if found else Spread()


def _scaled(value: F.Column, sd: float | None) -> F.Column:
    """With one row the deviation is undefined and the feature is 0."""
    return F.lit(0.0) if sd is None else value / F.lit(float(sd) + EPSILON)


#: Each feature in the model's order: the columns it needs and its value, given the table's spread.
FEATURES = {
    "txn_velocity": (("txn_velocity",), lambda s: F.col("txn_velocity")),
    "amount_z_score": (
        ("amount", "merchant_avg_amount"),
        lambda s: _scaled(F.col("amount") - F.col("merchant_avg_amount"), s.category_sd),
    ),
    "geo_jump_score": (("geo_flag",), lambda s: F.col("geo_flag")),
    "hour_risk_score": (("transaction_hour",), lambda s: hour_risk_score(F.col("transaction_hour"))),
    "amount_bucket_enc": (("amount_bucket",), lambda s: amount_bucket_enc(F.col("amount_bucket"))),
    "is_weekend": (("is_weekend",), lambda s: F.col("is_weekend")),
    FALLBACK_FEATURE: (("amount",), lambda s: _scaled(F.col("amount") - F.lit(s.amount_mean), s.amount_sd)),
}
FEATURE_ORDER = tuple(name for name in FEATURES if name != FALLBACK_FEATURE)


def amount_z_score(df: DataFrame) -> F.Column:
    """(amount - category mean) / (sd + 1e-9), sd over the category-mean column."""
    return FEATURES["amount_z_score"][1](measure_spread(df))


def amount_z_fallback(df: DataFrame) -> F.Column:
    """Global z-score of the amount with the sample deviation."""
    return FEATURES[FALLBACK_FEATURE][1](measure_spread(df))


def available_features(columns: list[str]) -> list[str]:
    """The features that ``columns`` allow; the global z-score only where fewer than two others do."""
    able = [name for name, (needed, _) in FEATURES.items() if set(needed) <= set(columns)]
    usual = [name for name in able if name != FALLBACK_FEATURE]
    return usual if len(usual) >= 2 else able


def feature_matrix(
    clean: DataFrame,
    keep: list[str] | tuple[str, ...] = (),
    *,
    names: list[str] | None = None,
    spread: Spread | None = None,
) -> tuple[DataFrame, list[str]]:
    """The id, the model features in their fixed order (null and NaN as 0), and ``keep``.

    Returns the DataFrame and the feature names. A kept column whose name
    is also a feature's is carried as ``<name>__kept``. No feature is an
    error. A model fitted earlier passes its feature ``names`` and ``spread``;
    a feature whose columns are missing is 0 then.
    """
    names = names or available_features(clean.columns)
    if not names:
        raise NoFeatureError("no model feature can be built from these columns")
    spread = spread or measure_spread(clean)
    exprs: dict[str, F.Column] = {}
    for name in names:
        needed, value = FEATURES[name]
        d = (value(spread) if set(needed) <= set(clean.columns) else F.lit(0.0)).cast("double")
        exprs[name] = F.coalesce(F.nanvl(d, F.lit(None).cast("double")), F.lit(0.0))
    cols = [c for c in keep if c in clean.columns and c != "transaction_id"]
    kept = [F.col(c).alias(f"{c}{KEPT_SUFFIX}" if c in exprs else c) for c in cols]
    return clean.select(F.col("transaction_id"), *kept, *[exprs[n].alias(n) for n in names]), names


def standardize_features(df: DataFrame, features: list[str]) -> DataFrame:
    """(x - mean) / population sd per feature; a constant column becomes 0."""
    aggs = []
    for f in features:
        aggs += [F.avg(f), F.stddev_pop(f)]
    stats = df.agg(*aggs).first()
    exprs = {}
    for i, f in enumerate(features):
        mean, sd = stats[2 * i], stats[2 * i + 1]
        if mean is None or sd is None or sd == 0.0:
            exprs[f] = F.lit(0.0)
        else:
            exprs[f] = (F.col(f) - F.lit(float(mean))) / F.lit(float(sd))
    return df.withColumns(exprs)
