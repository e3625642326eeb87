"""Column expressions: every function here maps Columns to a Column and runs
inside whole-stage code generation, with no Python on the row path."""

from txnscope.functions.amounts import (
    amount_bucket,
    amount_bucket_enc,
    is_valid_amount,
    money_avg,
    money_sum,
    round_half_up,
    to_amount,
)
from txnscope.functions.calendar import (
    calendar_parts,
    default_partition_date,
    epoch_parts,
    id_to_int,
    offset_parts,
    region_for_id,
    REGIONS,
)
from txnscope.functions.risk import geo_flag, hour_risk_score, mask_card

__all__ = [
    "REGIONS",
    "amount_bucket",
    "amount_bucket_enc",
    "calendar_parts",
    "default_partition_date",
    "epoch_parts",
    "geo_flag",
    "hour_risk_score",
    "id_to_int",
    "is_valid_amount",
    "mask_card",
    "money_avg",
    "money_sum",
    "offset_parts",
    "region_for_id",
    "round_half_up",
    "to_amount",
]
