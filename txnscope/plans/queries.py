"""Named jobs over a folder of upload tables.

Each function takes a SparkSession and the folder holding ``payments``,
``payments_resend``, ``merchant_uploads`` and ``role_overrides`` as Parquet,
and returns a DataFrame. Jobs that write (zones, manifest, exports, summary)
write below a fresh run folder in the shared checkpoint location and return
what they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.functions import (
    amount_bucket,
    amount_bucket_enc,
    calendar_parts,
    default_partition_date,
    epoch_parts,
    geo_flag,
    hour_risk_score,
    is_valid_amount,
    mask_card,
    offset_parts,
    region_for_id,
)
from txnscope.operators import dashboard, profiling, reports, scoring
from txnscope.operators.cleaning import dedup_transactions, drop_incomplete, drop_null_partitions, normalize_amount
from txnscope.operators.daily_flags import Known, flag_new_days
from txnscope.operators.drift import upload_drift as measure_drift
from txnscope.operators.explain import explain_scores
from txnscope.operators.forest import isolation_forest_fit, isolation_forest_score
from txnscope.operators.group_features import add_card_hour_velocity, merchant_stats
from txnscope.operators.group_features import card_rolling_velocity as rolling_velocity
from txnscope.operators.model_features import (
    FEATURE_ORDER,
    amount_z_fallback as z_fallback_expr,
    amount_z_score as z_score_expr,
    feature_matrix as build_feature_matrix,
    standardize_features as standardize,
)
from txnscope.operators.reconcile import reconcile, rejected_rows
from txnscope.operators.roles import rename_to_roles as apply_roles
from txnscope.plans.batch import run_batch
from txnscope.plans.clean import CleanResult, clean_transactions as build_clean, dedup_winners, deduplication, kept_rows
from txnscope.plans.score_job import read_outputs, read_scored, run_scoring
from txnscope.plans.tables import FEED, OVERRIDES, RESEND, SOURCES, UPLOADS, UPLOADS_RESEND, WIDE_UPLOADS
from txnscope.plans.tables import source_overrides, source_roles, table
from txnscope.plans.zone_job import CleanZone
from txnscope.sinks.catalog import describe_tables, publish_run
from txnscope.sinks.writers import (
    export_top_csv as write_top_csv,
    partition_counts,
    read_summary,
    read_top_csv,
    register_tables as register_views,
    write_scored_zone as write_scored,
    write_summary as write_summary_json,
)
from txnscope.sources.readers import scan_by_manifest as read_by_manifest, scan_parquet as read_parquet
from txnscope.sources.readers import scan_partitioned as read_partitioned
from txnscope.workspace import materialize, run_folder

CLEAN_COLUMNS_FEED = (
    "transaction_id", "isFraud", "timestamp", "amount", "product_code", "card2", "card3", "card4", "card5",
    "card6", "address_1", "address_2", "dist1", "P_emaildomain", "R_emaildomain", "C1", "C2", "D1", "M4",
    "card_masked", "transaction_hour", "is_weekend", "amount_bucket", "txn_velocity", "merchant_avg_amount",
    "amount_deviation", "geo_flag", "year", "month", "day", "region",
)


# ---------------------------------------------------------------- shared steps


def _clean(spark: SparkSession, data_dir: str, source: str = FEED) -> CleanResult:
    raw = table(spark, data_dir, source)
    return build_clean(raw, source_roles(spark, data_dir, source, raw))


def _renamed(spark: SparkSession, data_dir: str, source: str = FEED) -> DataFrame:
    raw = table(spark, data_dir, source)
    return apply_roles(raw, source_roles(spark, data_dir, source, raw))


def _zone_run(spark: SparkSession, data_dir: str, source: str = FEED, label: str = "clean") -> CleanZone:
    raw = table(spark, data_dir, source)
    roles = source_roles(spark, data_dir, source, raw)
    zone = CleanZone(spark, run_folder(spark, label))
    zone.build(raw, roles, source_file=f"{source}.parquet", source_format="parquet")
    return zone


def _standin_scored(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Scored rows whose raw score is the amount deviation, so every value is exact."""
    clean = _clean(spark, data_dir).rows if clean is None else clean
    return materialize(scoring.score_rows(clean.withColumn("raw_score", F.col("amount_deviation")), "raw_score"))


def _ordered(df: DataFrame, columns) -> DataFrame:
    return df.select(*[c for c in columns if c in df.columns])


# ---------------------------------------------------------------- whole jobs


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the payment feed into a fresh zone and return the zone's rows."""
    zone = _zone_run(spark, data_dir, FEED)
    return _ordered(zone.read(), CLEAN_COLUMNS_FEED)


def clean_merchant_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the merchant export (its own layout and overrides) into a fresh zone."""
    return _merchant_rows(_zone_run(spark, data_dir, UPLOADS))


def merge_uploads_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the merchant export, then merge its later export into the zone."""
    zone = _zone_run(spark, data_dir, UPLOADS, "merge")
    zone.merge(table(spark, data_dir, UPLOADS_RESEND), source_file=f"{UPLOADS}.parquet")
    return _merchant_rows(zone)


def _merchant_rows(zone: CleanZone) -> DataFrame:
    state_cols = [c for c in zone.state().columns if c != "card_number"]
    feats = ["card_masked", "transaction_hour", "is_weekend", "amount_bucket", "txn_velocity",
             "merchant_avg_amount", "amount_deviation", "geo_flag"]
    return _ordered(zone.read(), state_cols + feats + ["year", "month", "day", "region"])


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, then score with the isolation forest; returns the scored zone."""
    zone = _zone_run(spark, data_dir, FEED)
    out = run_scoring(spark, zone.zone, zone.manifest_path, f"{zone.base}/results")
    return read_scored(spark, out)


def score_merchant_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the merchant export, then score it; returns its scored zone (text ids)."""
    zone = _zone_run(spark, data_dir, UPLOADS)
    out = run_scoring(spark, zone.zone, zone.manifest_path, f"{zone.base}/results")
    return read_scored(spark, out)


def score_wide_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and score an upload of hundreds of columns whose names tell nothing."""
    raw = table(spark, data_dir, WIDE_UPLOADS)
    zone = CleanZone(spark, run_folder(spark, "wide"))
    roles = source_roles(spark, data_dir, WIDE_UPLOADS, raw)
    _, scored = run_batch(zone, raw, roles, source_file=f"{WIDE_UPLOADS}.parquet", source_format="parquet")
    return read_scored(spark, scored)


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch run; returns the run summary as written."""
    zone = _zone_run(spark, data_dir, FEED)
    out = run_scoring(spark, zone.zone, zone.manifest_path, f"{zone.base}/results")
    return read_outputs(spark, out)[1]


def merge_resend_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed, then merge its later re-send into the zone."""
    zone = _zone_run(spark, data_dir, FEED, "merge")
    zone.merge(table(spark, data_dir, RESEND), source_file=f"{FEED}.parquet")
    return _ordered(zone.read(), CLEAN_COLUMNS_FEED)


def _feed_columns(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    """The feed's own names of the id, the time and the amount."""
    found = source_roles(spark, data_dir, FEED).columns
    return found["transaction_id"], found["timestamp"], found["amount"]


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed and write the rows left out, with the reason, beside the zone."""
    zone = _zone_run(spark, data_dir)
    path = f"{zone.base}/rejected"
    rejected_rows(table(spark, data_dir, FEED), *_feed_columns(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def reconcile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed against its re-send, transaction by transaction."""
    before, after = table(spark, data_dir, FEED), table(spark, data_dir, RESEND)
    return reconcile(before, after, *_feed_columns(spark, data_dir))


def upload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each column of the re-send has moved from the feed."""
    return measure_drift(table(spark, data_dir, FEED), table(spark, data_dir, RESEND))


def validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-flight report of the three uploads; fails when one lacks an id or an amount."""
    from txnscope.plans.validation import require_valid, validate

    parts = [validate(table(spark, data_dir, s), s, source_overrides(spark, data_dir, s)) for s in SOURCES]
    return require_valid(materialize(reduce(DataFrame.unionByName, parts)))


def results_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 exported anomalies, each with the run summary."""
    from txnscope.plans.validation import preview

    scored = _standin_scored(spark, data_dir)
    base = run_folder(spark, "preview")
    write_top_csv(scoring.top_anomalies(scored), f"{base}/top_anomalies")
    write_summary_json(scoring.anomaly_summary(scored, f"{FEED}.parquet", list(FEATURE_ORDER)), f"{base}/summary")
    return preview(read_top_csv(spark, f"{base}/top_anomalies"), read_summary(spark, f"{base}/summary"))


# ---------------------------------------------------------------- sources and sinks


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir.rstrip('/')}/{FEED}.parquet")


def scan_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    zone = _zone_run(spark, data_dir)
    return _ordered(read_partitioned(spark, zone.zone), CLEAN_COLUMNS_FEED)


def scan_by_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    zone = _zone_run(spark, data_dir)
    return read_by_manifest(spark, zone.zone, zone.manifest_path)


def write_clean_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    zone = _zone_run(spark, data_dir)
    return partition_counts(spark, zone.zone)


def write_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    from txnscope.sinks.writers import MANIFEST_SCHEMA

    zone = _zone_run(spark, data_dir)
    return spark.read.schema(MANIFEST_SCHEMA).json(zone.manifest_path)


def write_scored_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored zone and count rows and flagged rows per partition."""
    scored = _standin_scored(spark, data_dir)
    path = f"{run_folder(spark, 'scored')}/scored"
    write_scored(scored, path)
    return partition_counts(spark, path, {"flagged": F.sum("is_anomaly").cast("long")})


def export_top_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _standin_scored(spark, data_dir)
    path = f"{run_folder(spark, 'top')}/top_anomalies"
    write_top_csv(scoring.top_anomalies(scored), path)
    return read_top_csv(spark, path)


def write_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _standin_scored(spark, data_dir)
    path = f"{run_folder(spark, 'summary')}/summary"
    write_summary_json(scoring.anomaly_summary(scored, f"{FEED}.parquet", list(FEATURE_ORDER)), path)
    return read_summary(spark, path)


def register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    zone = _zone_run(spark, data_dir)
    scored = _standin_scored(spark, data_dir, zone.read())
    scored_path = f"{zone.base}/scored"
    write_scored(scored, scored_path)
    top_path = f"{zone.base}/top_anomalies"
    write_top_csv(scoring.top_anomalies(scored), top_path)
    return register_views(
        spark,
        {
            "clean_transactions": read_partitioned(spark, zone.zone),
            "scored_transactions": read_partitioned(spark, scored_path),
            "top_anomalies": read_top_csv(spark, top_path),
        },
    )


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a batch run on the feed, then one on its re-send; what another session sees."""
    zone = CleanZone(spark, run_folder(spark, "published"))
    names: list[str] = []
    for source in (FEED, RESEND):
        raw = table(spark, data_dir, source)
        roles = source_roles(spark, data_dir, FEED, raw)
        _, scored = run_batch(zone, raw, roles, source_file=f"{source}.parquet", source_format="parquet")
        if scored:
            names = publish_run(spark, zone.zone, scored)
    return describe_tables(spark.newSession(), names)


# ---------------------------------------------------------------- profiling and roles


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [profiling.profile_dataset(table(spark, data_dir, s), s) for s in SOURCES]
    return reduce(DataFrame.unionByName, parts)


def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [profiling.column_null_counts(table(spark, data_dir, s), s) for s in (FEED, UPLOADS)]
    return reduce(DataFrame.unionByName, parts)


def label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.label_rate(table(spark, data_dir, FEED), "isFraud")


def detect_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    names = SOURCES + (OVERRIDES,)
    rows = [(s, profiling.detect_unique_key(table(spark, data_dir, s))) for s in names]
    return spark.createDataFrame(rows, "source_name string, unique_key string")


def _id_role_column(spark: SparkSession, data_dir: str, source: str) -> str | None:
    from txnscope.operators.roles import candidates_by_name

    df = table(spark, data_dir, source)
    overrides = source_overrides(spark, data_dir, source) if source != OVERRIDES else {}
    if "transaction_id" in overrides:
        return overrides["transaction_id"]
    used = set(overrides.values())
    found = next((c for c in candidates_by_name(df.columns)["transaction_id"] if c not in used), None)
    return found if found is not None else profiling.detect_unique_key(df, exclude=used)


def detect_amount_column(spark: SparkSession, data_dir: str) -> DataFrame:
    names = SOURCES + (OVERRIDES,)
    rows = []
    for s in names:
        id_col = _id_role_column(spark, data_dir, s)
        exclude = {id_col} if id_col else set()
        rows.append((s, profiling.detect_amount_column(table(spark, data_dir, s), exclude=exclude)))
    return spark.createDataFrame(rows, "source_name string, amount_column string")


def check_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [profiling.check_category_cardinality(table(spark, data_dir, s), s) for s in (FEED, UPLOADS)]
    return reduce(DataFrame.unionByName, parts)


def infer_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = []
    for s in SOURCES:
        rows += source_roles(spark, data_dir, s).as_rows(s)
    return spark.createDataFrame(rows, "source_name string, role string, source_column string, method string")


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and clean row counts as the clean run records them."""
    raw = table(spark, data_dir, FEED)
    zone = CleanZone(spark, run_folder(spark, "audit"))
    counts = zone.build(raw, source_roles(spark, data_dir, FEED, raw), source_file=f"{FEED}.parquet", source_format="parquet")
    return spark.createDataFrame(
        [(counts.raw_rows, counts.clean_rows, counts.raw_rows - counts.clean_rows)],
        "raw_rows long, clean_rows long, dropped_rows long",
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [profiling.approx_column_cardinality(table(spark, data_dir, s), s) for s in (FEED, UPLOADS)]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- cleaning steps


def rename_to_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _renamed(spark, data_dir)


def dedup_transactions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_transactions(_renamed(spark, data_dir))


def normalize_amount_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_amount(_renamed(spark, data_dir))


def drop_incomplete_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete(_renamed(spark, data_dir))


def drop_null_partitions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _renamed(spark, data_dir)
    parts = offset_parts(F.col("timestamp"))
    dated = default_partition_date(None)
    df = df.select(
        "transaction_id",
        "timestamp",
        "amount",
        dated["year"].cast("int").alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        F.when(F.col("transaction_id").isNotNull(), region_for_id(F.col("transaction_id"))).alias("region"),
    )
    return drop_null_partitions(df)


def project_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standin_scored(spark, data_dir)


# ---------------------------------------------------------------- row functions


def mask_card_query(spark: SparkSession, data_dir: str) -> DataFrame:
    df = table(spark, data_dir, FEED).select("card1").distinct()
    return df.select("card1", mask_card(F.col("card1"), df.schema["card1"].dataType).alias("card_masked"))


def amount_bucket_query(spark: SparkSession, data_dir: str) -> DataFrame:
    df = table(spark, data_dir, FEED).select(F.col("TransactionAmt").alias("amount"))
    df = df.filter(is_valid_amount(F.col("amount"))).distinct()
    return df.select("amount", amount_bucket(F.col("amount")).alias("amount_bucket"))


def geo_flag_query(spark: SparkSession, data_dir: str) -> DataFrame:
    df = table(spark, data_dir, FEED).select("addr1", "addr2").distinct()
    t1, t2 = df.schema["addr1"].dataType, df.schema["addr2"].dataType
    return df.select("addr1", "addr2", geo_flag(F.col("addr1"), t1, F.col("addr2"), t2).alias("geo_flag"))


def amount_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).rows.select("transaction_id", "product_code", "amount", "merchant_avg_amount", "amount_deviation")


def _distinct_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, FEED).select("TransactionDT").filter(F.col("TransactionDT").isNotNull()).distinct()


def time_parts_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _distinct_times(spark, data_dir)
    p = offset_parts(F.col("TransactionDT"))
    return df.select(
        "TransactionDT",
        p["transaction_hour"].alias("transaction_hour"),
        p["is_weekend"].alias("is_weekend"),
        F.lit(2024).alias("year"),
        p["month"].alias("month"),
        p["day"].alias("day"),
    )


def time_parts_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    df = table(spark, data_dir, UPLOADS).select("created_at").filter(F.col("created_at").isNotNull()).distinct()
    p = calendar_parts(F.col("created_at"), df.schema["created_at"].dataType)
    return df.select("created_at", *[p[c].alias(c) for c in ("transaction_hour", "is_weekend", "year", "month", "day")])


def time_parts_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _distinct_times(spark, data_dir)
    p = epoch_parts(F.col("TransactionDT"))
    return df.select("TransactionDT", *[p[c].alias(c) for c in ("transaction_hour", "is_weekend", "year", "month", "day")])


def _distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, FEED).select("TransactionID").filter(F.col("TransactionID").isNotNull()).distinct()


def default_partition_date_query(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _distinct_ids(spark, data_dir)
    p = default_partition_date(F.col("TransactionID"))
    return df.select("TransactionID", p["year"].cast("int").alias("year"), p["month"].alias("month"), p["day"].alias("day"))


def assign_region(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _distinct_ids(spark, data_dir)
    return df.select("TransactionID", region_for_id(F.col("TransactionID")).alias("region"))


# ---------------------------------------------------------------- group features


def txn_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).rows.select("transaction_id", "transaction_hour", "txn_velocity")


def card_hour_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    renamed = _renamed(spark, data_dir)
    with deduplication(renamed):
        winners = materialize(dedup_winners(renamed))
    rows = kept_rows(winners).filter(F.col("timestamp").isNotNull())
    rows = rows.select("transaction_id", "card_number", offset_parts(F.col("timestamp"))["transaction_hour"].alias("transaction_hour"))
    return add_card_hour_velocity(rows).select("transaction_id", "card_number", "transaction_hour", "card_hour_velocity")


def card_rolling_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and amount of the same card's transactions in the 24 hours up to each one."""
    renamed = _renamed(spark, data_dir)
    rows = kept_rows(dedup_winners(renamed)).filter(F.col("timestamp").isNotNull())
    with deduplication(renamed):
        rows = materialize(rows.select("transaction_id", "card_number", "timestamp", "amount"))
    return rolling_velocity(rows).drop("amount")


def merchant_avg_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    winners = dedup_winners(_renamed(spark, data_dir))
    return merchant_stats(kept_rows(winners)).select("product_code", "txn_count", "merchant_avg_amount")


# ---------------------------------------------------------------- model features


def amount_z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir).rows
    return clean.select("transaction_id", z_score_expr(clean).alias("amount_z_score"))


def hour_risk_score_query(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir).rows
    return clean.select("transaction_id", "transaction_hour", hour_risk_score(F.col("transaction_hour")).alias("hour_risk_score"))


def amount_bucket_enc_query(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir).rows
    return clean.select("transaction_id", "amount_bucket", amount_bucket_enc(F.col("amount_bucket")).alias("amount_bucket_enc"))


def amount_z_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir).rows
    return clean.select("transaction_id", z_fallback_expr(clean).alias("amount_z_fallback"))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feature_matrix(_clean(spark, data_dir).rows)[0]


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    fm, names = build_feature_matrix(_clean(spark, data_dir).rows)
    return standardize(materialize(fm), names)


def isolation_forest_fit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    fm, names = build_feature_matrix(_clean(spark, data_dir).rows)
    return isolation_forest_fit(materialize(fm), names)


def isolation_forest_score_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean path length and raw score of every row; the forest is kept as a view."""
    fm, names = build_feature_matrix(_clean(spark, data_dir).rows)
    fm = materialize(fm)
    forest = materialize(isolation_forest_fit(fm, names))
    forest.createOrReplaceTempView("isolation_forest")
    return isolation_forest_score(fm, names, forest).select("transaction_id", "mean_path_length", "raw_score")


def rescale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir).rows.select("transaction_id", F.col("amount_deviation").alias("raw_score"))
    return scoring.rescale_scores(clean, "raw_score")


def _flag(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    clean = materialize(_clean(spark, data_dir).rows.select("transaction_id", F.col("amount_deviation").alias("raw_score")))
    return scoring.flag_anomalies(clean, "raw_score", exact=exact).select("transaction_id", "raw_score", "threshold", "is_anomaly")


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flag(spark, data_dir, True)


def flag_anomalies_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flag(spark, data_dir, False)


def flag_day_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the feed as it grows month by month; only the stored sums and sketch are known of earlier months."""
    clean = materialize(_clean(spark, data_dir).rows.select("transaction_id", "product_code", "amount", "year", "month", "day"))
    state, known, parts = f"{run_folder(spark, 'daily')}/known", None, []
    for year, month in clean.select("year", "month").distinct().orderBy("year", "month").collect():
        flagged, after = flag_new_days(clean.filter((F.col("year") == year) & (F.col("month") == month)), known)
        after.save(state)
        known = Known.load(spark, state)
        parts.append(flagged)
    if not parts:
        parts = [flag_new_days(clean)[0]]
    columns = ("transaction_id", "year", "month", "day", "raw_score", "threshold", "is_anomaly")
    return reduce(DataFrame.unionByName, parts).select(*columns)


# ---------------------------------------------------------------- reports


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_volume(_clean(spark, data_dir).rows)


def fraud_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_merchants(_clean(spark, data_dir).rows)


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_hours(_clean(spark, data_dir).rows)


def settlement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.settlement_report(_clean(spark, data_dir).rows, "isFraud")


def settlement_report_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.settlement_report(_clean(spark, data_dir, UPLOADS).rows, "is_chargeback")


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.anomaly_summary(_standin_scored(spark, data_dir), f"{FEED}.parquet", list(FEATURE_ORDER))


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.top_anomalies(_standin_scored(spark, data_dir))


def fraud_capture_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest flags against the fraud labels, per product code."""
    from txnscope.operators.evaluation import fraud_capture_rate as capture
    from txnscope.plans.score_job import score_clean

    scored, _ = score_clean(materialize(_clean(spark, data_dir).rows), extra=("isFraud",))
    return capture(scored, "isFraud")


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature adds to the score of each flagged transaction; the forest is kept as a view."""
    from txnscope.plans.score_job import score_clean

    clean = materialize(_clean(spark, data_dir).rows)
    scored, model = score_clean(clean)
    model.forest.createOrReplaceTempView("isolation_forest")
    features = materialize(build_feature_matrix(clean, names=model.features, spread=model.spread)[0])
    return explain_scores(features, model.features, model.forest, scored.filter(F.col("is_anomaly") == 1))


def score_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean isolation-forest score and flag rate per day of the clean zone."""
    from txnscope.plans.score_job import score_clean

    scored, _ = score_clean(materialize(_clean(spark, data_dir).rows))
    return dashboard.score_drift_by_day(scored)


# ---------------------------------------------------------------- dashboard


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.score_histogram(_standin_scored(spark, data_dir))


def anomalies_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.anomalies_by_category(_standin_scored(spark, data_dir))


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.flagged_transactions(_standin_scored(spark, data_dir))


def anomalies_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.anomalies_by_region(_standin_scored(spark, data_dir))


def amount_vs_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.amount_vs_score(_standin_scored(spark, data_dir))


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpi_scorecard(_standin_scored(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored rows condensed to what all aggregated panels need under any filter."""
    return dashboard.dashboard_cube(_standin_scored(spark, data_dir))


def dashboard_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_slice(
        _standin_scored(spark, data_dir), ["high", "medium"], ["us-east-1"], ((2024, 2, 1), (2024, 3, 30))
    )
