"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant computes one job's result from the raw tables registered as
views under their own names (payments, payments_resend, ...). The tests run
the SQL in DuckDB and compare it with the Spark job's rows. Money sums use
decimals there too, and means are rounded half up from the decimal sum,
so both engines round the same values.
"""

from __future__ import annotations

# The clean rows of a payment feed given as the relation {source}.
_CLEAN_TEMPLATE = """
renamed AS (
  SELECT TransactionID AS transaction_id, isFraud, TransactionDT AS "timestamp", TransactionAmt AS amount,
         ProductCD AS product_code, card1 AS card_number, card2, card3, card4, card5, card6,
         addr1 AS address_1, addr2 AS address_2, dist1, P_emaildomain, R_emaildomain, C1, C2, D1, M4
  FROM {source}
  WHERE TransactionID IS NOT NULL
),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY "timestamp" ASC NULLS LAST,
               (amount IS NULL OR isnan(amount)) ASC,
               CASE WHEN NOT (amount IS NULL OR isnan(amount)) THEN amount END DESC NULLS LAST,
               isFraud ASC NULLS FIRST, product_code ASC NULLS FIRST, card_number ASC NULLS FIRST,
               card2 ASC NULLS FIRST, card3 ASC NULLS FIRST, card4 ASC NULLS FIRST, card5 ASC NULLS FIRST,
               card6 ASC NULLS FIRST, address_1 ASC NULLS FIRST, address_2 ASC NULLS FIRST,
               dist1 ASC NULLS FIRST, P_emaildomain ASC NULLS FIRST, R_emaildomain ASC NULLS FIRST,
               C1 ASC NULLS FIRST, C2 ASC NULLS FIRST, D1 ASC NULLS FIRST, M4 ASC NULLS FIRST) AS rn
    FROM renamed) WHERE rn = 1
),
kept AS (
  SELECT * FROM winners
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount > 0 AND NOT isinf(amount)
),
parts AS (
  SELECT *,
    CAST(floor("timestamp" / 86400.0) AS BIGINT) AS d,
    CAST(floor("timestamp" / 3600.0) AS BIGINT) AS h
  FROM kept
),
featured AS (
  SELECT *,
    CAST(((h % 24) + 24) % 24 AS INTEGER) AS transaction_hour,
    CAST((((d % 7) + 7) % 7) >= 5 AS INTEGER) AS is_weekend,
    CASE WHEN amount < 50 THEN 'low' WHEN amount < 500 THEN 'medium' ELSE 'high' END AS amount_bucket,
    CAST((((CAST(floor(d / 30.0) AS BIGINT) % 12) + 12) % 12) + 1 AS INTEGER) AS month,
    CAST((((d % 30) + 30) % 30) + 1 AS INTEGER) AS day
  FROM parts
),
grouped AS (
  SELECT *,
    count(transaction_id) OVER (PARTITION BY transaction_hour) AS txn_velocity,
    avg(amount) OVER (PARTITION BY product_code) AS merchant_avg_amount
  FROM featured
),
clean_transactions AS (
  SELECT transaction_id, isFraud, "timestamp", amount, product_code, card2, card3, card4, card5, card6,
         address_1, address_2, dist1, P_emaildomain, R_emaildomain, C1, C2, D1, M4,
         '****-****-****-' || right(CAST(abs(card_number) AS VARCHAR), 4) AS card_masked,
         transaction_hour, is_weekend, amount_bucket, CAST(txn_velocity AS BIGINT) AS txn_velocity,
         merchant_avg_amount,
         abs(amount - merchant_avg_amount) / (merchant_avg_amount + 1e-9) AS amount_deviation,
         CAST(address_1 <> address_2 AS INTEGER) AS geo_flag,
         2024 AS year, month, day,
         ['ap-south-1', 'us-east-1', 'eu-west-1'][CAST(((transaction_id % 3) + 3) % 3 AS INTEGER) + 1] AS region
  FROM grouped
  WHERE "timestamp" IS NOT NULL
)"""


def _with_clean(body: str, source: str = "payments") -> str:
    return "WITH " + _CLEAN_TEMPLATE.format(source=source).strip() + "\n" + body.strip()


# Stand-in scored rows: raw score r = amount_deviation, rescaled and flagged.
_SCORED_BODY = """,
stats AS (
  SELECT min(amount_deviation) AS lo, max(amount_deviation) AS hi,
         quantile_cont(amount_deviation, 0.98) AS q98
  FROM clean_transactions
),
scored_transactions AS (
  SELECT transaction_id, amount,
         CASE WHEN hi = lo THEN 0.0
              ELSE CAST(round(CAST(100.0 * (amount_deviation - lo) / (hi - lo) AS DECIMAL(38, 10)), 2) AS DOUBLE) END
           AS anomaly_score,
         CAST(amount_deviation > q98 AS INTEGER) AS is_anomaly,
         geo_flag, transaction_hour, amount_bucket, txn_velocity, product_code, year, month, day, region
  FROM clean_transactions, stats
)
"""


def _with_scored(body: str) -> str:
    return _with_clean(_SCORED_BODY + body)


CLEAN_TRANSACTIONS_SQL = _with_clean("SELECT * FROM clean_transactions")

MERGE_RESEND_UPLOAD_SQL = _with_clean(
    "SELECT * FROM clean_transactions",
    source="(SELECT * FROM payments UNION ALL SELECT * FROM payments_resend)",
)

DAILY_VOLUME_SQL = _with_clean("""
SELECT year, month, day, count(*) AS txn_count,
       CAST(round(sum(CAST(amount AS DECIMAL(38, 10))), 2) AS DOUBLE) AS total_amount,
       floor(sum(CAST(amount AS DECIMAL(38, 10))) * 100 / count(*) + 0.5) / 100 AS avg_amount
FROM clean_transactions GROUP BY year, month, day ORDER BY year, month, day
""")

PEAK_HOURS_SQL = _with_clean("""
SELECT transaction_hour, count(*) AS txn_volume,
       floor(sum(CAST(amount AS DECIMAL(38, 10))) * 100 / count(*) + 0.5) / 100 AS avg_amount,
       CAST(sum(geo_flag) AS BIGINT) AS geo_flagged_count
FROM clean_transactions GROUP BY transaction_hour ORDER BY transaction_hour
""")

SETTLEMENT_REPORT_SQL = _with_clean("""
SELECT product_code AS merchant_category, count(*) AS total_txns,
       CAST(round(sum(CAST(amount AS DECIMAL(38, 10))), 2) AS DOUBLE) AS settlement_amount,
       floor(sum(CAST(amount AS DECIMAL(38, 10))) * 100 / count(*) + 0.5) / 100 AS avg_txn_value
FROM clean_transactions WHERE isFraud = 0
GROUP BY product_code ORDER BY settlement_amount DESC, merchant_category ASC NULLS LAST
""")

FRAUD_MERCHANTS_SQL = _with_clean("""
SELECT product_code AS merchant_category, count(*) AS suspicious_txns,
       CAST(round(sum(CAST(amount AS DECIMAL(38, 10))), 2) AS DOUBLE) AS total_suspicious_amount,
       round(avg(amount_deviation), 4) AS avg_deviation
FROM clean_transactions WHERE geo_flag = 1 AND amount_bucket = 'high'
GROUP BY product_code ORDER BY suspicious_txns DESC, merchant_category ASC NULLS LAST
LIMIT 20
""")

TXN_VELOCITY_SQL = _with_clean("SELECT transaction_id, transaction_hour, txn_velocity FROM clean_transactions")

AMOUNT_DEVIATION_SQL = _with_clean(
    "SELECT transaction_id, product_code, amount, merchant_avg_amount, amount_deviation FROM clean_transactions"
)

MERCHANT_AVG_AMOUNT_SQL = _with_clean("""
SELECT product_code, count(*) AS txn_count, avg(amount) AS merchant_avg_amount FROM kept GROUP BY product_code
""")

CARD_HOUR_VELOCITY_SQL = _with_clean("""
SELECT transaction_id, card_number, transaction_hour,
       count(*) OVER (PARTITION BY card_number, transaction_hour) AS card_hour_velocity
FROM featured WHERE "timestamp" IS NOT NULL
""")

DEDUP_TRANSACTIONS_SQL = _with_clean("SELECT * FROM winners")

HOUR_RISK_SCORE_SQL = _with_clean("""
SELECT transaction_id, transaction_hour,
       CAST(CASE WHEN transaction_hour IN (23, 0, 1, 2, 3, 4) THEN 1.5 ELSE 1.0 END AS DOUBLE) AS hour_risk_score
FROM clean_transactions
""")

AMOUNT_BUCKET_ENC_SQL = _with_clean("""
SELECT transaction_id, amount_bucket,
       CAST(CASE amount_bucket WHEN 'medium' THEN 1.0 WHEN 'high' THEN 2.0 ELSE 0.0 END AS DOUBLE) AS amount_bucket_enc
FROM clean_transactions
""")

AMOUNT_Z_FALLBACK_SQL = _with_clean("""
SELECT transaction_id,
       coalesce((amount - avg(amount) OVER ()) / (stddev_samp(amount) OVER () + 1e-9), 0.0) AS amount_z_fallback
FROM clean_transactions
""")

AMOUNT_Z_SCORE_SQL = _with_clean("""
SELECT transaction_id,
       coalesce((amount - merchant_avg_amount) / (stddev_samp(merchant_avg_amount) OVER () + 1e-9), 0.0)
         AS amount_z_score
FROM clean_transactions
""")

ROW_COUNT_AUDIT_SQL = _with_clean("""
SELECT (SELECT count(*) FROM payments) AS raw_rows, (SELECT count(*) FROM clean_transactions) AS clean_rows,
       (SELECT count(*) FROM payments) - (SELECT count(*) FROM clean_transactions) AS dropped_rows
""")

RENAME_TO_ROLES_SQL = """
SELECT TransactionID AS transaction_id, isFraud, TransactionDT AS "timestamp", TransactionAmt AS amount,
       ProductCD AS product_code, card1 AS card_number, card2, card3, card4, card5, card6,
       addr1 AS address_1, addr2 AS address_2, dist1, P_emaildomain, R_emaildomain, C1, C2, D1, M4
FROM payments
"""

DROP_INCOMPLETE_SQL = """
SELECT TransactionID AS transaction_id, isFraud, TransactionDT AS "timestamp", TransactionAmt AS amount,
       ProductCD AS product_code, card1 AS card_number, card2, card3, card4, card5, card6,
       addr1 AS address_1, addr2 AS address_2, dist1, P_emaildomain, R_emaildomain, C1, C2, D1, M4
FROM payments WHERE TransactionID IS NOT NULL AND TransactionAmt IS NOT NULL
"""

NORMALIZE_AMOUNT_SQL = """
SELECT TransactionID AS transaction_id, isFraud, TransactionDT AS "timestamp", TransactionAmt AS amount,
       ProductCD AS product_code, card1 AS card_number, card2, card3, card4, card5, card6,
       addr1 AS address_1, addr2 AS address_2, dist1, P_emaildomain, R_emaildomain, C1, C2, D1, M4
FROM payments
WHERE TransactionAmt IS NOT NULL AND NOT isnan(TransactionAmt) AND TransactionAmt > 0 AND NOT isinf(TransactionAmt)
"""

LABEL_RATE_SQL = """
SELECT count(isFraud) AS labelled, count(*) FILTER (WHERE isFraud = 1) AS fraud_rows,
       100.0 * count(*) FILTER (WHERE isFraud = 1) / nullif(count(isFraud), 0) AS fraud_rate_pct
FROM payments
"""

MASK_CARD_SQL = """
SELECT DISTINCT card1, '****-****-****-' || right(CAST(abs(card1) AS VARCHAR), 4) AS card_masked FROM payments
"""

AMOUNT_BUCKET_SQL = """
SELECT DISTINCT TransactionAmt AS amount,
       CASE WHEN TransactionAmt < 50 THEN 'low' WHEN TransactionAmt < 500 THEN 'medium' ELSE 'high' END
         AS amount_bucket
FROM payments
WHERE TransactionAmt IS NOT NULL AND NOT isnan(TransactionAmt) AND TransactionAmt > 0 AND NOT isinf(TransactionAmt)
"""

GEO_FLAG_SQL = "SELECT DISTINCT addr1, addr2, CAST(addr1 <> addr2 AS INTEGER) AS geo_flag FROM payments"

TIME_PARTS_OFFSET_SQL = """
SELECT DISTINCT TransactionDT,
       CAST(((CAST(floor(TransactionDT / 3600.0) AS BIGINT) % 24) + 24) % 24 AS INTEGER) AS transaction_hour,
       CAST((((CAST(floor(TransactionDT / 86400.0) AS BIGINT) % 7) + 7) % 7) >= 5 AS INTEGER) AS is_weekend,
       2024 AS year,
       CAST((((CAST(floor(TransactionDT / 2592000.0) AS BIGINT) % 12) + 12) % 12) + 1 AS INTEGER) AS month,
       CAST((((CAST(floor(TransactionDT / 86400.0) AS BIGINT) % 30) + 30) % 30) + 1 AS INTEGER) AS day
FROM payments WHERE TransactionDT IS NOT NULL
"""

TIME_PARTS_EPOCH_SQL = """
SELECT DISTINCT TransactionDT,
       CAST(hour(make_timestamp(TransactionDT * 1000000)) AS INTEGER) AS transaction_hour,
       CAST(dayofweek(make_timestamp(TransactionDT * 1000000)) IN (0, 6) AS INTEGER) AS is_weekend,
       CAST(year(make_timestamp(TransactionDT * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(TransactionDT * 1000000)) AS INTEGER) AS month,
       CAST(day(make_timestamp(TransactionDT * 1000000)) AS INTEGER) AS day
FROM payments WHERE TransactionDT IS NOT NULL
"""

TIME_PARTS_CALENDAR_SQL = """
SELECT DISTINCT created_at,
       CAST(hour(created_at) AS INTEGER) AS transaction_hour,
       CAST(dayofweek(created_at) IN (0, 6) AS INTEGER) AS is_weekend,
       CAST(year(created_at) AS INTEGER) AS year,
       CAST(month(created_at) AS INTEGER) AS month,
       CAST(day(created_at) AS INTEGER) AS day
FROM merchant_uploads WHERE created_at IS NOT NULL
"""

DEFAULT_PARTITION_DATE_SQL = """
SELECT DISTINCT TransactionID, 2024 AS year,
       CAST((((TransactionID % 12) + 12) % 12) + 1 AS INTEGER) AS month,
       CAST((((TransactionID % 30) + 30) % 30) + 1 AS INTEGER) AS day
FROM payments WHERE TransactionID IS NOT NULL
"""

ASSIGN_REGION_SQL = """
SELECT DISTINCT TransactionID,
       ['ap-south-1', 'us-east-1', 'eu-west-1'][CAST(((TransactionID % 3) + 3) % 3 AS INTEGER) + 1] AS region
FROM payments WHERE TransactionID IS NOT NULL
"""

PROJECT_SCORED_SQL = _with_scored("SELECT * FROM scored_transactions")

RESCALE_SCORES_SQL = _with_scored("""
SELECT c.transaction_id, c.amount_deviation AS raw_score, s.anomaly_score
FROM clean_transactions c JOIN scored_transactions s USING (transaction_id)
""")

FLAG_ANOMALIES_SQL = _with_scored("""
SELECT transaction_id, amount_deviation AS raw_score, q98 AS threshold,
       CAST(amount_deviation > q98 AS INTEGER) AS is_anomaly
FROM clean_transactions, stats
""")

TOP_ANOMALIES_SQL = _with_scored("""
SELECT transaction_id, amount, anomaly_score, geo_flag, transaction_hour, amount_bucket, txn_velocity, product_code
FROM scored_transactions WHERE is_anomaly = 1
ORDER BY anomaly_score DESC, transaction_id ASC LIMIT 1000
""")

ANOMALY_SUMMARY_SQL = _with_scored("""
SELECT count(*) AS total_scored, CAST(coalesce(sum(is_anomaly), 0) AS BIGINT) AS anomalies_detected,
       coalesce(CAST(round(CAST(100.0 * sum(is_anomaly) AS DECIMAL(38, 10)) / nullif(count(*), 0), 2) AS DOUBLE), 0.0)
         AS anomaly_rate_pct,
       'payments.parquet' AS source_file,
       ['txn_velocity', 'amount_z_score', 'geo_jump_score', 'hour_risk_score', 'amount_bucket_enc', 'is_weekend']
         AS features_used
FROM scored_transactions
""")

SCORE_HISTOGRAM_SQL = _with_scored("""
SELECT bin, CAST(5.0 * (bin - 1) AS DOUBLE) AS bin_low, CAST(5.0 * bin AS DOUBLE) AS bin_high, count(*) AS txn_count
FROM (SELECT CAST(least(floor(anomaly_score / 5.0) + 1, 20) AS INTEGER) AS bin FROM scored_transactions)
GROUP BY bin ORDER BY bin
""")

ANOMALIES_BY_CATEGORY_SQL = _with_scored("""
SELECT product_code, CAST(sum(is_anomaly) AS BIGINT) AS anomalies, count(*) AS txn_count
FROM scored_transactions GROUP BY product_code
""")

FLAGGED_TRANSACTIONS_SQL = _with_scored("""
SELECT transaction_id, amount, anomaly_score, product_code, transaction_hour
FROM scored_transactions WHERE is_anomaly = 1
""")

ANOMALIES_BY_REGION_SQL = _with_scored("""
SELECT region, CAST(sum(is_anomaly) AS BIGINT) AS anomalies,
       sum(is_anomaly) / nullif(sum(sum(is_anomaly)) OVER (), 0) AS share
FROM scored_transactions GROUP BY region
""")

AMOUNT_VS_SCORE_SQL = _with_scored("""
SELECT CAST(floor(log10(amount)) AS INTEGER) AS amount_bin,
       CAST(least(floor(anomaly_score / 5.0) + 1, 20) AS INTEGER) AS score_bin,
       is_anomaly, count(*) AS txn_count
FROM scored_transactions GROUP BY ALL
""")

DASHBOARD_CUBE_SQL = _with_scored("""
SELECT amount_bucket, region, year, month, day, product_code,
       CAST(floor(log10(amount)) AS INTEGER) AS amount_bin, is_anomaly,
       count(*) AS txn_count, sum(anomaly_score) AS score_sum,
       list_transform(range(1, 21), lambda i: len(list_filter(
         list(CAST(least(floor(anomaly_score / 5.0) + 1, 20) AS INTEGER)), lambda b: b = i))) AS score_counts
FROM scored_transactions GROUP BY ALL
""")

CARD_ROLLING_VELOCITY_SQL = _with_clean("""
SELECT transaction_id, card_number, "timestamp",
       count(*) OVER recent AS txns_24h, sum(amount) OVER recent AS amount_24h
FROM featured WHERE "timestamp" IS NOT NULL
WINDOW recent AS (PARTITION BY card_number ORDER BY "timestamp" RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)
""")

KPI_SCORECARD_SQL = _with_scored("""
SELECT avg(anomaly_score) AS avg_score, CAST(coalesce(sum(is_anomaly), 0) AS BIGINT) AS anomalies,
       count(*) AS total_scored
FROM scored_transactions
""")

DASHBOARD_SLICE_SQL = _with_scored("""
SELECT * FROM scored_transactions
WHERE amount_bucket IN ('high', 'medium') AND region IN ('us-east-1')
  AND year * 10000 + month * 100 + day BETWEEN 20240201 AND 20240330
""")

FEATURE_MATRIX_SQL = _with_clean("""
SELECT transaction_id,
       CAST(txn_velocity AS DOUBLE) AS txn_velocity,
       coalesce((amount - merchant_avg_amount) / (stddev_samp(merchant_avg_amount) OVER () + 1e-9), 0.0)
         AS amount_z_score,
       CAST(coalesce(geo_flag, 0) AS DOUBLE) AS geo_jump_score,
       CAST(CASE WHEN transaction_hour IN (23, 0, 1, 2, 3, 4) THEN 1.5 ELSE 1.0 END AS DOUBLE) AS hour_risk_score,
       CAST(CASE amount_bucket WHEN 'medium' THEN 1.0 WHEN 'high' THEN 2.0 ELSE 0.0 END AS DOUBLE) AS amount_bucket_enc,
       CAST(coalesce(is_weekend, 0) AS DOUBLE) AS is_weekend
FROM clean_transactions
""")

# The merchant export's clean rows, without the region (a hash of the text id).
_UPLOADS_CLEAN = """
WITH renamed AS (
  SELECT my_txn_id AS transaction_id,
         CASE WHEN regexp_full_match(trim(transaction_value, ' \t\n\r'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                OR lower(trim(transaction_value, ' \t\n\r')) IN ('nan', '+nan', '-nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')
              THEN TRY_CAST(trim(transaction_value, ' \t\n\r') AS DOUBLE) END AS amount,
         created_at AS "timestamp", card_account AS card_number, city AS address_1, zip_code AS address_2,
         merchant_category AS product_code, channel, device, tags, note, status, is_chargeback
  FROM merchant_uploads WHERE my_txn_id IS NOT NULL
),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY "timestamp" ASC NULLS LAST,
               (amount IS NULL OR isnan(amount)) ASC,
               CASE WHEN NOT (amount IS NULL OR isnan(amount)) THEN amount END DESC NULLS LAST,
               card_number ASC NULLS FIRST, address_1 ASC NULLS FIRST, address_2 ASC NULLS FIRST,
               product_code ASC NULLS FIRST, channel ASC NULLS FIRST, device ASC NULLS FIRST,
               tags ASC NULLS FIRST, note ASC NULLS FIRST, status ASC NULLS FIRST,
               is_chargeback ASC NULLS FIRST) AS rn
    FROM renamed) WHERE rn = 1
),
kept AS (
  SELECT * FROM winners
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount > 0 AND NOT isinf(amount)
),
uploads_clean AS (
  SELECT *, avg(amount) OVER (PARTITION BY product_code) AS merchant_avg_amount
  FROM kept WHERE "timestamp" IS NOT NULL
)
"""

SETTLEMENT_REPORT_UPLOADS_SQL = _UPLOADS_CLEAN + """
SELECT product_code AS merchant_category, count(*) AS total_txns,
       CAST(round(sum(CAST(amount AS DECIMAL(38, 10))), 2) AS DOUBLE) AS settlement_amount,
       floor(sum(CAST(amount AS DECIMAL(38, 10))) * 100 / count(*) + 0.5) / 100 AS avg_txn_value
FROM uploads_clean WHERE is_chargeback = 0
GROUP BY product_code ORDER BY settlement_amount DESC, merchant_category ASC NULLS LAST
"""


# Columns of the two upload layouts, in schema order, with their kind
# ("f" floating, "s" text, "o" other); NaN counts as missing only in "f".
_FEED_COLUMNS = (
    ("TransactionID", "o"), ("isFraud", "o"), ("TransactionDT", "o"), ("TransactionAmt", "f"),
    ("ProductCD", "s"), ("card1", "o"), ("card2", "f"), ("card3", "f"), ("card4", "s"), ("card5", "f"),
    ("card6", "s"), ("addr1", "f"), ("addr2", "f"), ("dist1", "f"), ("P_emaildomain", "s"),
    ("R_emaildomain", "s"), ("C1", "f"), ("C2", "f"), ("D1", "f"), ("M4", "s"),
)
_UPLOAD_COLUMNS = (
    ("my_txn_id", "s"), ("transaction_value", "s"), ("created_at", "o"), ("card_account", "s"), ("city", "s"),
    ("zip_code", "s"), ("merchant_category", "s"), ("channel", "s"), ("device", "o"), ("tags", "o"),
    ("note", "s"), ("status", "s"), ("is_chargeback", "o"),
)


def _missing(name: str, kind: str) -> str:
    cond = f'"{name}" IS NULL' + (f' OR isnan("{name}")' if kind == "f" else "")
    return f"count(*) FILTER (WHERE {cond})"


def _null_counts(table: str, columns) -> str:
    parts = [
        f"SELECT '{table}' AS source_name, '{c}' AS column_name, {i + 1} AS position, "
        f"{_missing(c, k)} AS null_count, count(*) - {_missing(c, k)} AS filled_count FROM {table}"
        for i, (c, k) in enumerate(columns)
    ]
    return "\nUNION ALL\n".join(parts)


def _category(table: str, columns) -> str:
    parts = [
        f"SELECT '{table}' AS source_name, '{c}' AS column_name, "
        f"count(DISTINCT \"{c}\") + max(CASE WHEN \"{c}\" IS NULL THEN 1 ELSE 0 END) AS distinct_values, "
        f"CAST(least(100.0, 0.1 * count(*)) AS DOUBLE) AS threshold FROM {table}"
        for c, k in columns
        if k == "s"
    ]
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT *, distinct_values < threshold AS accepted FROM ({body})"


def _drift(name: str, kind: str) -> str:
    """One column of the feed against the re-send; all but text ('s') are numbers."""
    if kind == "s":
        distance = "least(1.0, sum(abs(b / fb - a / fa)) / 2)"
    else:
        distance = "max(abs(upto_b / fb - upto_a / fa))"
    filled = f'"{name}" IS NOT NULL' + (f' AND NOT isnan("{name}")' if kind == "f" else "")
    return f"""
SELECT '{name}' AS column_name,
       (SELECT {_missing(name, kind)} / nullif(count(*), 0) FROM payments) AS missing_before,
       (SELECT {_missing(name, kind)} / nullif(count(*), 0) FROM payments_resend) AS missing_after,
       {distance} AS distance, count(*) FILTER (WHERE b = 0) AS new_values
FROM (SELECT *, nullif(sum(b) OVER (), 0) AS fb, nullif(sum(a) OVER (), 0) AS fa,
             sum(b) OVER (ORDER BY x) AS upto_b, sum(a) OVER (ORDER BY x) AS upto_a
      FROM (SELECT x, sum(b) AS b, sum(a) AS a FROM (
              SELECT "{name}" AS x, 1 AS b, 0 AS a FROM payments WHERE {filled}
              UNION ALL SELECT "{name}", 0, 1 FROM payments_resend WHERE {filled}) GROUP BY x))"""


UPLOAD_DRIFT_SQL = "\nUNION ALL".join(_drift(c, k) for c, k in _FEED_COLUMNS)

COLUMN_NULL_COUNTS_SQL = _null_counts("payments", _FEED_COLUMNS) + "\nUNION ALL\n" + _null_counts(
    "merchant_uploads", _UPLOAD_COLUMNS
)

CHECK_CATEGORY_CARDINALITY_SQL = (
    _category("payments", _FEED_COLUMNS) + "\nUNION ALL\n" + _category("merchant_uploads", _UPLOAD_COLUMNS)
)

PROFILE_DATASET_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source_name, count(*) AS records, {len(cols)} AS columns, "
    f"{' + '.join(_missing(c, k) for c, k in cols)} AS null_cells FROM {t}"
    for t, cols in (("payments", _FEED_COLUMNS), ("payments_resend", _FEED_COLUMNS), ("merchant_uploads", _UPLOAD_COLUMNS))
)

RESULTS_PREVIEW_SQL = _with_scored(""",
top AS (
  SELECT transaction_id, amount, anomaly_score, geo_flag, transaction_hour, amount_bucket, txn_velocity, product_code
  FROM scored_transactions WHERE is_anomaly = 1
  ORDER BY anomaly_score DESC, transaction_id ASC LIMIT 1000
),
summary AS (
  SELECT count(*) AS total_scored, CAST(coalesce(sum(is_anomaly), 0) AS BIGINT) AS anomalies_detected,
         coalesce(CAST(round(CAST(100.0 * sum(is_anomaly) AS DECIMAL(38, 10)) / nullif(count(*), 0), 2) AS DOUBLE), 0.0)
           AS anomaly_rate_pct
  FROM scored_transactions
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY anomaly_score DESC, transaction_id ASC) AS INTEGER) AS rank, top.*,
         summary.total_scored, summary.anomalies_detected, summary.anomaly_rate_pct
  FROM top, summary
) WHERE rank <= 100
""")

REGISTER_TABLES_SQL = _with_scored("""
SELECT 'clean_transactions' AS table_name, count(*) AS row_count FROM clean_transactions
UNION ALL SELECT 'scored_transactions', count(*) FROM scored_transactions
UNION ALL SELECT 'top_anomalies', least(count(*), 1000) FROM scored_transactions WHERE is_anomaly = 1
""")

WRITE_CLEAN_ZONE_SQL = _with_clean("""
SELECT year, month, region, count(*) AS row_count FROM clean_transactions GROUP BY year, month, region
""")

WRITE_SCORED_ZONE_SQL = _with_scored("""
SELECT year, month, region, count(*) AS row_count, CAST(sum(is_anomaly) AS BIGINT) AS flagged
FROM scored_transactions GROUP BY year, month, region
""")

SCAN_BY_MANIFEST_SQL = _with_clean("""
SELECT transaction_id, amount, "timestamp", address_1, address_2, product_code, transaction_hour, is_weekend,
       amount_bucket, txn_velocity, merchant_avg_amount, amount_deviation, geo_flag, card_masked,
       year, month, day, region
FROM clean_transactions
""")

SCAN_PARQUET_SQL = "SELECT * FROM payments"

SCAN_LANDING_ZONE_SQL = """
SELECT *, 'payments.parquet' AS source_file FROM payments
UNION ALL
SELECT *, 'RESEND.PARQUET' AS source_file FROM payments_resend
"""
