"""Catalog of the jobs by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimrisk.plans import (
    claims_jobs,
    feature_jobs,
    history_jobs,
    insight_jobs,
    model_jobs,
    pattern_jobs,
    report_jobs,
    reserve_jobs,
    score_jobs,
    selection_jobs,
    store_jobs,
    tracking_jobs,
)
from claimrisk.streaming import intake, monitor, scoring_stream, updates

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # claims table
    "table_scan": claims_jobs.table_scan,
    "table_overwrite": claims_jobs.table_overwrite,
    "modeling_projection": claims_jobs.modeling_projection,
    "threshold_flag": claims_jobs.threshold_flag,
    "claims_table_build": claims_jobs.claims_table_build,
    "claims_quality_report": claims_jobs.claims_quality_report,
    "ordered_preview": claims_jobs.ordered_preview,
    "claims_upsert": claims_jobs.claims_upsert,
    "change_feed_health": claims_jobs.change_feed_health,
    "settlement_development": claims_jobs.settlement_development,
    # keyed derivations
    "weighted_assign": claims_jobs.weighted_assign,
    "uniform_int_assign": claims_jobs.uniform_int_assign,
    "date_lookback_assign": claims_jobs.date_lookback_assign,
    "rule_classify": claims_jobs.rule_classify,
    "pattern_reserve": claims_jobs.pattern_reserve,
    "amount_perturb": claims_jobs.amount_perturb,
    "planted_claims_build": claims_jobs.planted_claims_build,
    # calendar and splits
    "calendar_parts": claims_jobs.calendar_parts,
    "weekend_flag": claims_jobs.weekend_flag_job,
    "season_flag": claims_jobs.season_flag_job,
    "train_test_split": claims_jobs.train_test_split_job,
    "split_counts": claims_jobs.split_counts,
    "training_row_quarantine": claims_jobs.training_row_quarantine,
    # features
    "category_index": feature_jobs.category_index,
    "one_hot": feature_jobs.one_hot,
    "assemble_features": feature_jobs.assemble_features,
    "train_fitted_features": feature_jobs.train_fitted_features,
    "feature_engineering": feature_jobs.feature_engineering,
    # models
    "one_factor_lift": model_jobs.one_factor_lift,
    "glm_gamma": model_jobs.glm_gamma,
    "gbt_regression": model_jobs.gbt_regression,
    "glm_relativities": model_jobs.glm_relativities,
    "gbt_feature_importance": model_jobs.gbt_feature_importance,
    "severity_bakeoff": model_jobs.severity_bakeoff,
    "batch_score": model_jobs.batch_score,
    "residuals_by_store_age": model_jobs.residuals_by_store_age,
    "run_record": model_jobs.run_record,
    "model_signature": model_jobs.model_signature,
    "model_registry_publish": model_jobs.model_registry_publish,
    "publish_and_score": model_jobs.publish_and_score,
    "fnol_batch_scoring": model_jobs.fnol_batch_scoring,
    "open_claims_reserve_gap": model_jobs.open_claims_reserve_gap,
    "severity_end_to_end": model_jobs.severity_end_to_end,
    # stored scores
    "rmse": score_jobs.rmse,
    "mae": score_jobs.mae,
    "champion_select": score_jobs.champion_select,
    "lift_table": score_jobs.lift_table,
    "risk_deciles": score_jobs.risk_deciles,
    "lift_ratio": score_jobs.lift_ratio,
    "high_exposure_flag": score_jobs.high_exposure_flag,
    "regression_metrics_by_segment": score_jobs.regression_metrics_by_segment,
    "calibration_by_segment": score_jobs.calibration_by_segment,
    "lift_by_segment": score_jobs.lift_by_segment,
    "score_coverage": score_jobs.score_coverage,
    "exposure_threshold_approx": score_jobs.exposure_threshold_approx,
    "approx_lift_table": score_jobs.approx_lift_table,
    # portfolio reports
    "segment_risk": report_jobs.segment_risk,
    "segment_risk_rollup": report_jobs.segment_risk_rollup,
    "store_age_risk_curve": report_jobs.store_age_risk_curve,
    "reserve_adequacy": report_jobs.reserve_adequacy,
    "litigation_rate_by_segment": report_jobs.litigation_rate_by_segment,
    "seasonal_claim_mix": report_jobs.seasonal_claim_mix,
    "store_risk_ranking": report_jobs.store_risk_ranking,
    "calendar_risk": report_jobs.calendar_risk,
    "claim_type_mix_by_brand": report_jobs.claim_type_mix_by_brand,
    "cost_quantiles_by_type": report_jobs.cost_quantiles_by_type,
    "approx_stores_by_segment": report_jobs.approx_stores_by_segment,
    "reporting_lag_by_type": report_jobs.reporting_lag_by_type,
    "reserve_development_by_quarter": claims_jobs.reserve_development_by_quarter,
    # patterns and model selection
    "category_spelling_repair": pattern_jobs.category_spelling_repair,
    "unreported_claims_projection": pattern_jobs.unreported_claims_projection,
    "risk_pattern_search": pattern_jobs.risk_pattern_search,
    "catalog_tables_refresh": feature_jobs.catalog_tables_refresh,
    "litigation_propensity": selection_jobs.litigation_propensity,
    "severity_tuning": selection_jobs.severity_tuning,
    "model_retrain_promote": selection_jobs.model_retrain_promote,
    # claim histories, restaurants, and what models have learnt
    "champion_significance": score_jobs.champion_significance,
    "score_time_state": history_jobs.score_time_state,
    "month_end_reserves": history_jobs.month_end_reserves,
    "settlement_time_curve": history_jobs.settlement_time_curve,
    "store_credibility": store_jobs.store_credibility,
    "incident_clusters": store_jobs.incident_clusters,
    "daily_segment_sketches": store_jobs.daily_segment_sketches,
    "store_history_features": store_jobs.store_history_features,
    "open_reserve_risk": reserve_jobs.open_reserve_risk,
    "prediction_intervals": insight_jobs.prediction_intervals,
    "age_type_interaction": insight_jobs.age_type_interaction,
    "narrative_severity": insight_jobs.narrative_severity,
    "fnol_score_reasons": insight_jobs.fnol_score_reasons,
    # tracking
    "training_drift": tracking_jobs.training_drift,
    "run_leaderboard": tracking_jobs.run_leaderboard,
    "experiment_summary": tracking_jobs.experiment_summary,
    "latest_model_version": tracking_jobs.latest_model_version,
    "version_run_metrics": tracking_jobs.version_run_metrics,
    "signature_check": tracking_jobs.signature_check,
    # streams (run to the end of the available input)
    "claims_intake_stream": intake.claims_intake_stream,
    "claims_update_stream": updates.claims_update_stream,
    "fnol_stream_scoring": scoring_stream.fnol_stream_scoring,
    "score_monitor_stream": monitor.score_monitor_stream,
}
