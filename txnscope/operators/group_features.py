"""Features computed over groups of rows: velocity and category means.

Each is an aggregate (partial on the executors, so a hot key is pre-reduced)
joined back to the rows. The counts of the 24 hours are always broadcast. Other
group tables are written first, so Spark knows their size in bytes and broadcasts
them below its own threshold; beyond it the join shuffles and adaptive execution
splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscope.functions.amounts import money_parts
from txnscope.workspace import materialize

# Small floor that keeps the deviation defined for a zero mean.
EPSILON = 1e-9


def join_group_stats(rows: DataFrame, stats: DataFrame, keys: list[str], *, bounded: bool = False, stored: bool = False) -> DataFrame:
    """Left-join per-group values onto rows, matching null keys to null keys.

    ``bounded`` says the group table has a small size by construction, ``stored``
    that it is read from files.
    """
    if not (bounded or stored):
        stats = materialize(stats)
    renamed = stats.select(
        [F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)]
        + [F.col(c) for c in stats.columns if c not in keys]
    )
    right = F.broadcast(renamed) if bounded else renamed
    cond = [rows[k].eqNullSafe(right[f"__key{i}"]) for i, k in enumerate(keys)]
    joined = rows.join(right, on=cond, how="left")
    return joined.drop(*[f"__key{i}" for i in range(len(keys))])


def hour_counts(rows: DataFrame, id_col: str = "transaction_id", hour_col: str = "transaction_hour") -> DataFrame:
    """Rows (non-null ids) per hour of day; at most 25 groups with the null hour."""
    return rows.groupBy(hour_col).agg(F.count(id_col).cast("long").alias("txn_velocity"))


def add_txn_velocity(rows: DataFrame, id_col: str = "transaction_id", hour_col: str = "transaction_hour") -> DataFrame:
    """txn_velocity: rows with the same hour of day over the whole table."""
    return join_group_stats(rows, hour_counts(rows, id_col, hour_col), [hour_col], bounded=True)


def merchant_stats(rows: DataFrame, code_col: str = "product_code", amount_col: str = "amount") -> DataFrame:
    """Rows and mean amount per product code (exact text, null its own group)."""
    return rows.groupBy(code_col).agg(
        F.count(F.lit(1)).cast("long").alias("txn_count"),
        F.avg(amount_col).alias("merchant_avg_amount"),
    )


def add_merchant_features(rows: DataFrame, code_col: str = "product_code", amount_col: str = "amount") -> DataFrame:
    """merchant_avg_amount and amount_deviation = |amount - avg| / (avg + 1e-9)."""
    stats = merchant_stats(rows, code_col, amount_col).drop("txn_count")
    out = join_group_stats(rows, stats, [code_col])
    avg = F.col("merchant_avg_amount")
    return out.withColumn("amount_deviation", F.abs(F.col(amount_col) - avg) / (avg + F.lit(EPSILON)))


def card_hour_counts(rows: DataFrame, card_col: str = "card_number", hour_col: str = "transaction_hour") -> DataFrame:
    return rows.groupBy(card_col, hour_col).agg(F.count(F.lit(1)).cast("long").alias("card_hour_velocity"))


def card_rolling_velocity(rows: DataFrame, seconds: int = 86_400) -> DataFrame:
    """txns_24h and amount_24h: the same card's rows in the ``seconds`` up to each row.

    ``rows`` is read twice, so it should be stored; times are whole seconds. A card's
    rows are first added up by second. Each sum counts from its second on and is taken
    away ``seconds`` later, so that running totals give every window. Time is cut
    into stretches of that length, each of which starts with what the one before it
    holds: a task never has more than two sums for each second of one stretch,
    however busy the card, and the work grows in proportion to the rows.
    """
    exact, large = money_parts(F.col("amount"))
    stretch = F.floor(F.col("timestamp") / seconds)
    by_second = rows.groupBy("card_number", "timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact).alias("exact"), F.count(large).alias("n_large"), F.sum(large).alias("large")
    )
    sums = ("n", "exact", "n_large", "large")

    def change(stretch_no, at, sign: int):
        return F.struct(stretch_no.alias("stretch"), at.alias("at"), *[(F.lit(sign) * F.col(c)).alias(c) for c in sums])

    changes = F.array(
        change(stretch, F.col("timestamp"), 1),
        change(stretch + 1, (stretch + 1) * seconds, 1),
        change(stretch + 1, F.col("timestamp") + seconds, -1),
    )
    at_second = by_second.select("card_number", F.explode(changes).alias("c")).select("card_number", "c.*")
    at_second = at_second.groupBy("card_number", "stretch", "at").agg(*[F.sum(c).alias(c) for c in sums])
    so_far = Window.partitionBy("card_number", "stretch").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    n, exact, n_large, large = (F.sum(c).over(so_far) for c in sums)
    amount = F.coalesce(exact.cast("double"), F.lit(0.0)) + F.when(n_large > 0, large).otherwise(0.0)
    totals = at_second.select("card_number", F.col("at").alias("timestamp"), n.alias("txns_24h"), amount.alias("amount_24h"))
    return join_group_stats(rows, totals.filter("txns_24h > 0"), ["card_number", "timestamp"])


def add_card_hour_velocity(rows: DataFrame, card_col: str = "card_number", hour_col: str = "transaction_hour") -> DataFrame:
    """card_hour_velocity: rows with the same card and the same hour of day.

    The group table grows with the number of cards, so Spark decides by its size
    how to join it.
    """
    return join_group_stats(rows, card_hour_counts(rows, card_col, hour_col), [card_col, hour_col])
