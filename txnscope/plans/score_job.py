"""The scoring job: clean zone to scored zone, top-anomaly export and summary.

Only the columns the manifest names are read. Features are row expressions over
the zone; the forest is grown from a bounded sample; raw scores are
written once to the checkpoint folder, and the minimum, maximum and
contamination quantile are aggregates over that copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnscope.operators.forest import N_TREES, SAMPLE_SIZE, SEED, isolation_forest_fit, isolation_forest_score
from txnscope.operators.model_features import KEPT_SUFFIX, Spread, feature_matrix, measure_spread
from txnscope.operators.scoring import (
    CONTAMINATION,
    SCORED_COLUMNS,
    anomaly_summary,
    contamination_threshold,
    flag_anomalies,
    rescale_scores,
    score_stats,
    top_anomalies,
)
from txnscope.sinks.writers import export_top_csv, read_summary, read_top_csv, write_scored_zone, write_summary
from txnscope.sources.readers import read_manifest, scan_by_manifest, scan_partitioned
from txnscope.workspace import materialize

TOP_K = 1000


@dataclass
class ScoreModel:
    """All that the score of a row depends on beside the row itself."""

    forest: DataFrame
    features: list[str]
    spread: Spread
    low: float | None
    high: float | None
    threshold: float | None


@dataclass
class ScoreOutputs:
    scored_zone: str
    top_csv: str
    summary_path: str
    model: ScoreModel
    id_type: str = "long"


def raw_scores(clean: DataFrame, model: ScoreModel, keep: list[str]) -> DataFrame:
    """``keep`` of each row with its raw_score by the model's forest."""
    fm, names = feature_matrix(clean, keep=keep, names=model.features, spread=model.spread)
    raw = isolation_forest_score(fm, names, model.forest).drop("mean_path_length", *names)
    return raw.withColumnsRenamed({f"{c}{KEPT_SUFFIX}": c for c in keep if f"{c}{KEPT_SUFFIX}" in raw.columns})


def score_clean(
    clean: DataFrame,
    *,
    trees: int = N_TREES,
    psi: int = SAMPLE_SIZE,
    seed: int = SEED,
    contamination: float = CONTAMINATION,
    exact_threshold: bool = True,
    extra: tuple[str, ...] = (),
) -> tuple[DataFrame, ScoreModel]:
    """Scored rows (the thirteen scored columns plus ``extra``) and the model fitted on them.

    ``clean`` is read several times, so it should be stored.
    """
    keep = [c for c in SCORED_COLUMNS + tuple(extra) if c in clean.columns]
    spread = measure_spread(clean)
    fm, names = feature_matrix(clean, spread=spread)
    forest = materialize(isolation_forest_fit(fm, names, trees=trees, psi=psi, seed=seed))
    model = ScoreModel(forest, names, spread, None, None, None)
    raw = materialize(raw_scores(clean, model, keep))
    stats = score_stats(raw, "raw_score")
    model.low, model.high, n = stats
    model.threshold = contamination_threshold(raw, "raw_score", contamination, exact_threshold, n)
    scored = rescale_scores(raw, "raw_score", stats=stats)
    scored = flag_anomalies(scored, "raw_score", threshold=model.threshold, n=n)
    extra_cols = [c for c in extra if c in scored.columns and c not in SCORED_COLUMNS]
    return scored.select(*[c for c in SCORED_COLUMNS if c in scored.columns], *extra_cols), model


def run_scoring(
    spark: SparkSession,
    clean_zone: str,
    manifest_path: str | None,
    out_base: str,
    *,
    top_k: int = TOP_K,
    summary_path: str | None = None,
    **forest_args,
) -> ScoreOutputs:
    """Score the clean zone and write scored zone, top-anomaly CSV and summary.

    The summary goes to ``summary_path`` if given, else below ``out_base``.
    """
    out_base = out_base.rstrip("/")
    clean = scan_by_manifest(spark, clean_zone, manifest_path)
    scored, model = score_clean(clean, **forest_args)
    id_type = scored.schema["transaction_id"].dataType.simpleString()
    outputs = ScoreOutputs(f"{out_base}/scored", f"{out_base}/top_anomalies", summary_path or f"{out_base}/summary", model, id_type)
    write_scored_zone(scored, outputs.scored_zone)
    export_top_csv(top_anomalies(scored, top_k), outputs.top_csv)
    manifest = read_manifest(spark, manifest_path) if manifest_path else None
    source = manifest["source_file"] if manifest is not None else None
    write_summary(anomaly_summary(scored, source, model.features), outputs.summary_path)
    return outputs


def read_scored(spark: SparkSession, outputs: ScoreOutputs) -> DataFrame:
    """The scored zone, with those of the scored columns that its source allowed."""
    rows = scan_partitioned(spark, outputs.scored_zone)
    return rows.select(*[c for c in SCORED_COLUMNS if c in rows.columns])


def read_outputs(spark: SparkSession, outputs: ScoreOutputs) -> tuple[DataFrame, DataFrame]:
    return read_top_csv(spark, outputs.top_csv, outputs.id_type), read_summary(spark, outputs.summary_path)
