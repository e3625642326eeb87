"""Rows that cleaning leaves out, and the differences between two uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.functions.amounts import is_valid_amount
from txnscope.operators.cleaning import dedup_transactions
from txnscope.workspace import materialize

ROW = "__row"


def rejected_rows(raw: DataFrame, id_col: str, time_col: str, amount_col: str) -> DataFrame:
    """Every row of ``raw`` that cleaning leaves out, with the first ``reason`` that applies.

    Only rows whose id occurs more than once are compared with others. They are numbered,
    and the survivors of the deduplication are joined back by that number, so an id with
    very many rows is spread like any other rows.
    """
    ids = raw.filter(F.col(id_col).isNotNull()).groupBy(id_col).count()
    repeated = materialize(ids.filter("count > 1").select(id_col))
    verdict = F.when(~F.coalesce(is_valid_amount(F.col(amount_col)), F.lit(False)), "bad_amount")
    verdict = verdict.when(F.col(time_col).isNull(), "missing_time").otherwise("kept")

    own = raw.withColumn("reason", F.when(F.col(id_col).isNull(), "missing_id").otherwise(verdict))
    own = own.filter(F.col("reason") != "kept").join(repeated, id_col, "left_anti")

    rows = materialize(raw.join(repeated, id_col, "left_semi").withColumn(ROW, F.monotonically_increasing_id()))
    winners = dedup_transactions(rows, id_col, time_col, amount_col, row_col=ROW)
    judged = rows.join(winners.select(ROW, verdict.alias("reason")), ROW, "left")
    judged = judged.withColumn("reason", F.coalesce("reason", F.lit("duplicate"))).filter(F.col("reason") != "kept")
    return own.select(*raw.columns, "reason").union(judged.select(*raw.columns, "reason"))


def reconcile(before: DataFrame, after: DataFrame, id_col: str, time_col: str, amount_col: str) -> DataFrame:
    """One row per id of either upload: missing, added, changed or same, and what changed.

    Each upload is first reduced to one row per id. Two nulls are equal, and so are two NaN.
    """
    names = [c for c in before.columns if c != id_col]

    def side(df: DataFrame, name: str) -> DataFrame:
        one = dedup_transactions(df, id_col, time_col, amount_col)
        return one.select(F.col(id_col).alias("transaction_id"), F.struct(*names).alias(name))

    both = side(before, "before").join(side(after, "after"), "transaction_id", "full_outer")
    old, new = F.col("before"), F.col("after")
    differs = F.array(*[F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in names])
    in_both = old.isNotNull() & new.isNotNull()
    changed = F.when(in_both, F.array_compact(differs)).otherwise(F.array().cast("array<string>"))
    status = F.when(new.isNull(), "missing").when(old.isNull(), "added")
    return both.withColumn("changed_columns", changed).select(
        "transaction_id",
        status.when(F.size("changed_columns") > 0, "changed").otherwise("same").alias("status"),
        "changed_columns",
        old[amount_col].alias("amount_before"),
        new[amount_col].alias("amount_after"),
    )
