"""Raw upload to clean zone.

Order of the steps, which matters: rename to roles, drop null ids, read the
amount as a double, deduplicate, keep finite positive amounts, card mask,
time parts, amount band, hour velocity, category mean and deviation, address
flag, partition columns, and last drop rows without a partition. Group
features therefore see every deduplicated positive row, including rows
without a time that the last step removes.

Each step runs only if its input columns exist, so the output schema follows
the input. The deduplicated rows are written once to the checkpoint folder;
the group tables and the final projection read that copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.functions import (
    amount_bucket,
    calendar_parts,
    default_partition_date,
    epoch_parts,
    geo_flag,
    id_to_int,
    mask_card,
    offset_parts,
    region_for_id,
)
from txnscope.operators.cleaning import cast_amount, dedup_transactions, drop_null_ids, drop_null_partitions
from txnscope.operators.group_features import add_merchant_features, add_txn_velocity
from txnscope.functions.amounts import is_valid_amount
from txnscope.operators.roles import RoleMap, rename_to_roles
from txnscope.workspace import late_choice, materialize, small_parts

# Derived columns in the order they appear in the clean zone.
FEATURE_COLUMNS = (
    "card_masked",
    "transaction_hour",
    "is_weekend",
    "amount_bucket",
    "txn_velocity",
    "merchant_avg_amount",
    "amount_deviation",
    "geo_flag",
)
# Features the manifest lists, in its order.
MANIFEST_FEATURES = (
    "transaction_hour",
    "is_weekend",
    "amount_bucket",
    "txn_velocity",
    "merchant_avg_amount",
    "amount_deviation",
    "geo_flag",
    "card_masked",
)
PARTITION_COLUMNS = ("year", "month", "region")
DATE_COLUMNS = ("year", "month", "day", "region")
NUMERIC_TIME = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

# A task of the deduplication may have so many rows, or so many times the mean.
TASK_ROWS = 1_000_000
UNEVEN = 4


@dataclass
class CleanResult:
    """The clean rows (lazy, reading the materialized deduplicated rows) and what was found."""

    rows: DataFrame
    roles: RoleMap
    features: list[str] = field(default_factory=list)

    def detected_features(self) -> list[str]:
        return [f for f in MANIFEST_FEATURES if f in self.rows.columns]


def dedup_winners(renamed: DataFrame) -> DataFrame:
    """One row per non-null id, the dedup survivor, amount read as a double (lazy).

    The amount is not checked yet: a survivor with a bad amount removes its id.
    """
    df = drop_null_ids(renamed)
    df = cast_amount(df)
    return dedup_transactions(df)


def _evenly_dealt(rows: DataFrame, id_col: str) -> bool:
    """Whether no task of a shuffle by id gets very many rows, from one narrow scan.

    False without any id: Spark would then drop the empty plan and, with it, the count
    of raw rows that is observed in it.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.filter(F.col(id_col).isNotNull()).groupBy(F.pmod(F.hash(id_col), F.lit(tasks))).count()
    largest, total = counts.agg(F.max("count"), F.sum("count")).first()
    return bool(total) and largest <= max(TASK_ROWS, UNEVEN * total / tasks)


@contextmanager
def deduplication(renamed: DataFrame, columnar: bool = True) -> Iterator[None]:
    """Settings under which ``dedup_winners(renamed)`` is written without spilling.

    A busy id is thinned out before the shuffle, for which each task sorts its rows; they
    are read in small parts then. A small part of a ``columnar`` file can still hold
    millions of rows, so there this is done only if some id is busy.
    """
    spark = renamed.sparkSession
    with ExitStack() as settings:
        settings.enter_context(small_parts(spark))
        if columnar and "transaction_id" in renamed.columns and _evenly_dealt(renamed, "transaction_id"):
            settings.enter_context(late_choice(spark))
        yield


def kept_rows(winners: DataFrame) -> DataFrame:
    """Survivors with a finite positive amount."""
    if "amount" in winners.columns:
        return winners.filter(is_valid_amount(F.col("amount")))
    return winners


def time_parts(df: DataFrame, time_mode: str = "offset") -> dict[str, F.Column]:
    """Hour, weekend and date parts of the timestamp column, by its type.

    Numbers are seconds from an arbitrary start on the 360-day calendar
    (``time_mode='offset'``) or Unix seconds (``'epoch'``); dates, times and
    text are read as calendar times.
    """
    if "timestamp" not in df.columns:
        return {}
    dtype = df.schema["timestamp"].dataType
    t = F.col("timestamp")
    if isinstance(dtype, NUMERIC_TIME):
        return epoch_parts(t) if time_mode == "epoch" else offset_parts(t)
    return calendar_parts(t, dtype)


def add_row_features(df: DataFrame, keep_card: bool = False, time_mode: str = "offset") -> DataFrame:
    """Card mask, time parts and amount band, in one projection."""
    new: dict[str, F.Column] = {}
    if "card_number" in df.columns:
        new["card_masked"] = mask_card(F.col("card_number"), df.schema["card_number"].dataType)
    parts = time_parts(df, time_mode)
    new.update(parts)
    if "amount" in df.columns:
        new["amount_bucket"] = amount_bucket(F.col("amount"))
    out = df.withColumns(new) if new else df
    if "card_number" in out.columns and not keep_card:
        out = out.drop("card_number")
    return out


def add_partition_columns(df: DataFrame) -> DataFrame:
    """year, month, day and region, filling whichever the source lacks."""
    id_int = None
    if "transaction_id" in df.columns:
        id_int = id_to_int(F.col("transaction_id"), df.schema["transaction_id"].dataType)
    defaults = default_partition_date(id_int)
    new = {c: defaults[c] for c in ("year", "month", "day") if c not in df.columns}
    if "region" not in df.columns:
        new["region"] = region_for_id(id_int)
    return df.withColumns(new) if new else df


def clean_from_winners(winners: DataFrame, roles: RoleMap, *, time_mode: str = "offset", keep_card: bool = False) -> CleanResult:
    """Clean rows from materialized dedup survivors: features, partitions, order."""
    df = add_row_features(kept_rows(winners), keep_card=keep_card, time_mode=time_mode)
    if "transaction_id" in df.columns and "transaction_hour" in df.columns:
        df = add_txn_velocity(df)
    if "product_code" in df.columns and "amount" in df.columns:
        df = add_merchant_features(df)
    if "address_1" in df.columns and "address_2" in df.columns:
        df = df.withColumn(
            "geo_flag",
            geo_flag(
                F.col("address_1"), df.schema["address_1"].dataType, F.col("address_2"), df.schema["address_2"].dataType
            ),
        )
    df = add_partition_columns(df)
    df = drop_null_partitions(df)
    front = [c for c in winners.columns if c in df.columns and c not in DATE_COLUMNS]
    feats = [c for c in FEATURE_COLUMNS if c in df.columns]
    out = df.select(*[F.col(f"`{c}`") for c in front + feats + list(DATE_COLUMNS)])
    out = out.withColumns({c: F.col(c).cast("int") for c in ("year", "month", "day")})
    return CleanResult(rows=out, roles=roles, features=feats)


def clean_transactions(
    raw: DataFrame,
    roles: RoleMap,
    *,
    time_mode: str = "offset",
    keep_card: bool = False,
    checkpoint: bool = True,
) -> CleanResult:
    """Build the clean rows of one upload, given its roles.

    The dedup survivors are written to the checkpoint folder once
    (``checkpoint=True``), so the group aggregates and the final projection
    read the same rows without repeating the shuffle.
    """
    renamed = rename_to_roles(raw, roles)
    winners = dedup_winners(renamed)
    if checkpoint:
        with deduplication(renamed):
            winners = materialize(winners)
    return clean_from_winners(winners, roles, time_mode=time_mode, keep_card=keep_card)
