"""Every job that has reference SQL returns the same rows as that SQL over the same tables."""

from __future__ import annotations

import pytest

from assay.plans import envelope_checks as K
from assay.plans import envelope_metrics as M
from assay.plans import history as H
from assay.plans import incremental as I
from assay.plans import landing as W
from assay.plans import landing_quality as L
from assay.plans import records as R
from assay.plans import spec as S
from assay.plans import stewardship as T

from sqlcompare import canonical, duck

PAIRS = [
    (M.metric_size, M.SIZE_SQL), (M.metric_completeness, M.COMPLETENESS_SQL),
    (M.metric_compliance, M.COMPLIANCE_SQL), (M.metric_pattern_match, M.PATTERN_MATCH_SQL),
    (M.metric_min_length, M.MIN_LENGTH_SQL), (M.metric_max_length, M.MAX_LENGTH_SQL),
    (M.metric_minimum, M.MINIMUM_SQL), (M.metric_maximum, M.MAXIMUM_SQL), (M.metric_mean, M.MEAN_SQL),
    (M.metric_sum, M.SUM_SQL), (M.metric_standard_deviation, M.STANDARD_DEVIATION_SQL),
    (M.metric_count_distinct, M.COUNT_DISTINCT_SQL), (M.metric_distinctness, M.DISTINCTNESS_SQL),
    (M.metric_uniqueness, M.UNIQUENESS_SQL), (M.metric_unique_value_ratio, M.UNIQUE_VALUE_RATIO_SQL),
    (M.metric_entropy, M.ENTROPY_SQL), (M.metric_mutual_information, M.MUTUAL_INFORMATION_SQL),
    (M.metric_correlation, M.CORRELATION_SQL), (M.metric_data_type, M.DATA_TYPE_SQL),
    (M.metric_histogram, M.HISTOGRAM_SQL),
    (K.shipped_spec_checks, K.SHIPPED_SPEC_CHECKS_SQL), (K.check_has_size, K.CHECK_HAS_SIZE_SQL),
    (K.check_completeness_family, K.CHECK_COMPLETENESS_FAMILY_SQL),
    (K.check_uniqueness_family, K.CHECK_UNIQUENESS_FAMILY_SQL),
    (K.check_statistic_bands, K.CHECK_STATISTIC_BANDS_SQL), (K.check_pattern_family, K.CHECK_PATTERN_FAMILY_SQL),
    (K.check_data_type_family, K.CHECK_DATA_TYPE_FAMILY_SQL), (K.check_sign_family, K.CHECK_SIGN_FAMILY_SQL),
    (K.check_column_comparisons, K.CHECK_COLUMN_COMPARISONS_SQL),
    (K.check_contained_in_family, K.CHECK_CONTAINED_IN_FAMILY_SQL),
    (R.entity_routing, R.ENTITY_ROUTING_SQL), (R.filter_known_classes, R.FILTER_KNOWN_CLASSES_SQL),
    (R.explode_premium_modifiers, R.EXPLODE_PREMIUM_MODIFIERS_SQL),
    (R.explode_fund_allocations, R.EXPLODE_FUND_ALLOCATIONS_SQL),
    (H.history_ingest, H.HISTORY_INGEST_SQL), (H.history_filter_tags, H.HISTORY_FILTER_TAGS_SQL),
    (H.history_filter_analyzers, H.HISTORY_FILTER_ANALYZERS_SQL),
    (H.daily_metric_series, H.DAILY_METRIC_SERIES_SQL), (H.anomaly_daily_size, H.ANOMALY_DAILY_SIZE_SQL),
    (H.anomaly_daily_minimum, H.ANOMALY_DAILY_MINIMUM_SQL), (H.anomaly_daily_sum, H.ANOMALY_DAILY_SUM_SQL),
    (H.anomaly_daily_max_length, H.ANOMALY_DAILY_MAX_LENGTH_SQL),
    (H.anomaly_daily_compliance, H.ANOMALY_DAILY_COMPLIANCE_SQL),
    (I.incremental_partition_metrics, I.INCREMENTAL_PARTITION_METRICS_SQL),
    (L.duplicate_landings, L.DUPLICATE_LANDINGS_SQL), (L.landing_delay, L.LANDING_DELAY_SQL),
    (R.explode_pending_transactions, R.EXPLODE_PENDING_TRANSACTIONS_SQL),
    (R.explode_contacts, R.EXPLODE_CONTACTS_SQL), (R.compact_telemetry, R.COMPACT_TELEMETRY_SQL),
    (R.parse_balances, R.PARSE_BALANCES_SQL), (R.quarantine_summary, R.QUARANTINE_SUMMARY_SQL), (H.history_load_by_key, H.HISTORY_LOAD_BY_KEY_SQL),
    (S.explode_spec_rules, S.EXPLODE_SPEC_RULES_SQL), (S.spec_validation, S.SPEC_VALIDATION_SQL),
    (W.parse_raw_files, W.PARSE_RAW_FILES_SQL), (W.quarantine_raw_files, W.QUARANTINE_RAW_FILES_SQL),
    (T.record_violations, T.RECORD_VIOLATIONS_SQL), (T.entity_current_state, T.ENTITY_CURRENT_STATE_SQL),
    (T.entity_history, T.ENTITY_HISTORY_SQL), (T.replay_reconciliation, T.REPLAY_RECONCILIATION_SQL),
    (H.anomaly_alert_history, H.ANOMALY_ALERT_HISTORY_SQL),
    (T.orphan_records, T.ORPHAN_RECORDS_SQL), (T.weekly_value_drift, T.WEEKLY_VALUE_DRIFT_SQL),
    (H.anomaly_suite, H.ANOMALY_SUITE_SQL), (H.anomaly_relative_rate, H.ANOMALY_RELATIVE_RATE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    got = canonical(job(spark, folder).collect())
    want = canonical(duck(folder).execute(sql).fetchall())
    assert got == want
