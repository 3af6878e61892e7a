"""Every job by name, for the command line and for schedulers."""

from riskline.plans import intake, log, model, records
from riskline.streaming import jobs as streams
from riskline.streaming import chain, service, upkeep

JOBS = {
    # Raw patient records.
    "table_shape": records.table_shape,
    "parse_bmi_text": records.parse_bmi_text,
    "impute_bmi_mean": records.impute_bmi_mean,
    "coerce_wire_records": records.coerce_wire_records,
    "encode_wire_json": records.encode_wire_json,
    "numeric_summary": records.numeric_summary,
    "flag_prevalence": records.flag_prevalence,
    "category_counts": records.category_counts,
    "missing_profile": records.missing_profile,
    "stroke_rate_by_group": records.stroke_rate_by_group,
    "conflicting_patient_ids": records.conflicting_patient_ids,
    "dedupe_patient_records": records.dedupe_patient_records,
    "approx_numeric_quantiles": records.approx_numeric_quantiles,
    "category_variant_groups": records.category_variant_groups,
    "validate_patient_records": records.validate_patient_records,
    "keyed_holdout_split": records.keyed_holdout_split,
    "class_balance_weights": records.class_balance_weights,
    "index_categories": records.index_categories,
    "one_hot_categories": records.one_hot_categories,
    "standardize_numerics": records.standardize_numerics,
    # Intake messages.
    "dedupe_intake_capture": intake.dedupe_intake_capture,
    "decode_intake_messages": intake.decode_intake_messages,
    "fill_smoking_unknown": intake.fill_smoking_unknown,
    "drop_incomplete_messages": intake.drop_incomplete_messages,
    "quarantine_bad_messages": intake.quarantine_bad_messages,
    "message_field_health": intake.message_field_health,
    "site_rejection_rates": intake.site_rejection_rates,
    "recover_rejected_messages": intake.recover_rejected_messages,
    "reconcile_scored_messages": intake.reconcile_scored_messages,
    "scoring_lag_by_day": intake.scoring_lag_by_day,
    "site_daily_counts": intake.site_daily_counts,
    "top_sites_by_volume": intake.top_sites_by_volume,
    "partition_offset_gaps": intake.partition_offset_gaps,
    "late_message_counts": intake.late_message_counts,
    "approx_distinct_sites_per_day": intake.approx_distinct_sites_per_day,
    # Prediction log.
    "confusion_counts": log.confusion_counts,
    "accuracy_score": log.accuracy_score,
    "precision_score": log.precision_score,
    "recall_score": log.recall_score,
    "specificity_score": log.specificity_score,
    "weighted_f1_score": log.weighted_f1_score,
    "metrics_table": log.metrics_table,
    "metrics_by_age_band": log.metrics_by_age_band,
    "metrics_by_day": log.metrics_by_day,
    "filter_cohort": log.filter_cohort,
    "prediction_kpis": log.prediction_kpis,
    "prediction_counts": log.prediction_counts,
    "prediction_breakdown": log.prediction_breakdown,
    "flag_shares": log.flag_shares,
    "risk_trend": log.risk_trend,
    "latest_predictions": log.latest_predictions,
    "predictions_newest_first": log.predictions_newest_first,
    "scatter_points": log.scatter_points,
    "daily_risk_by_cohort": log.daily_risk_by_cohort,
    "duplicate_log_rows": log.duplicate_log_rows,
    "dedupe_prediction_log": log.dedupe_prediction_log,
    "refresh_dashboard_reports": log.refresh_dashboard_reports,
    # Model.
    "prepare_patient_features": model.prepare_patient_features,
    "fitted_feature_state": model.fitted_feature_state,
    "profile_clean_records": model.profile_clean_records,
    "holdout_class_balance": model.holdout_class_balance,
    "train_stroke_forest": model.train_stroke_forest,
    "evaluate_stroke_forest": model.evaluate_stroke_forest,
    "forest_holdout_scores": model.forest_holdout_scores,
    "assess_saved_forest": model.assess_saved_forest,
    "holdout_calibration": model.holdout_calibration,
    "holdout_threshold_curve": model.holdout_threshold_curve,
    "score_patient_records": model.score_patient_records,
    "rescore_prediction_log": model.rescore_prediction_log,
    "preview_patient_records": model.preview_patient_records,
    "tune_stroke_forest": model.tune_stroke_forest,
    "forest_input_importance": model.forest_input_importance,
    "message_feature_vectors": model.message_feature_vectors,
    "unseen_category_counts": model.unseen_category_counts,
    "glucose_drift_by_day": model.glucose_drift_by_day,
    "batch_stream_feature_parity": model.batch_stream_feature_parity,
    # Streams over the captured tables.
    "publish_patient_messages": streams.publish_patient_messages,
    "count_intake_batches": streams.count_intake_batches,
    "featurize_intake_stream": streams.featurize_intake_stream,
    "score_intake_stream": streams.score_intake_stream,
    "run_intake_streams": service.run_intake_streams,
    "risk_trend_stream": streams.risk_trend_stream,
    "intake_volume_per_minute": streams.intake_volume_per_minute,
    "streaming_category_counts": streams.streaming_category_counts,
    "maintain_dashboard_totals": streams.maintain_dashboard_totals,
    "repair_scoring_log": upkeep.repair_scoring_log,
    "run_records_to_reports": chain.run_records_to_reports,
}
