"""Registry of all jobs, keyed by name."""

from driftgauge.plans.drift import breakdowns, categories, joint, rankings, trends
from driftgauge.plans.models import exposure, responses
from driftgauge.plans.monitoring import backfill, columns, drills, teams, weekly
from driftgauge.plans.numeric import clusters, deciles, profiles, units
from driftgauge.plans.population import households, reweighting, turnover
from driftgauge.plans.quality import checks, reconciliation
from driftgauge.plans.transitions import (
    boards,
    causes,
    customers,
    faults,
    outlook,
    verdicts,
)
from driftgauge.plans.versions import audit, storage
from driftgauge.streaming import intake, live, snapshots

_JOBS = (
    weekly.weekly_monitoring_run,
    weekly.drift_summary,
    weekly.transition_crosstab,
    backfill.drift_backfill,
    backfill.crosstab_backfill,
    teams.run_validation,
    teams.drift_per_config,
    teams.crosstab_per_config,
    columns.monitored_columns,
    columns.categorical_columns,
    columns.categorical_columns_approx,
    columns.long_format,
    drills.drift_history_upsert,
    drills.weekly_run_restart,
    drills.drift_history_schema_merge,
    drills.failed_overwrite_recovery,
    audit.monday_snapshots,
    audit.schema_changes,
    audit.snapshot_key_audit,
    audit.crosstab_inflating_ids,
    storage.snapshot_load,
    storage.update_merge_snapshot,
    breakdowns.drift_by_segment,
    breakdowns.drift_by_household,
    breakdowns.tag_drift,
    breakdowns.drift_from_sample,
    categories.category_lifecycle,
    categories.category_spelling_variants,
    categories.heavy_categories_approx,
    joint.feature_association_drift,
    joint.snapshot_classifier_drift,
    rankings.drift_variable_scores,
    rankings.drift_top_movers,
    rankings.rare_category_shifts,
    rankings.drift_threshold_tuning,
    rankings.drift_by_commit,
    trends.drift_against_baseline,
    trends.drift_alert_episodes,
    trends.share_cusum_alerts,
    trends.share_trend_outliers,
    boards.feature_health_board,
    boards.crosstab_heatmap_grid,
    causes.drift_decomposition,
    causes.co_changing_features,
    causes.drift_root_cause_slices,
    customers.snapshot_row_diff,
    customers.transition_examples,
    customers.value_spells,
    customers.unlikely_customer_moves,
    faults.mass_reclassification_alerts,
    faults.category_renames,
    faults.feature_stability,
    faults.value_flip_flops,
    outlook.transition_share_projection,
    outlook.drift_permutation_test,
    verdicts.drift_cause_verdict,
    verdicts.drift_cause_backtest,
    clusters.customer_cluster_drift,
    deciles.score_band_drift,
    deciles.score_decile_migration,
    profiles.numeric_profile_trend,
    profiles.numeric_distribution_distance,
    profiles.numeric_quantiles_approx,
    units.numeric_unit_changes,
    checks.missing_value_trend,
    checks.household_consistency,
    checks.source_freshness,
    reconciliation.update_reconciliation,
    households.household_link_groups,
    reweighting.population_reweighting,
    turnover.population_turnover,
    turnover.population_overlap_approx,
    exposure.model_input_exposure,
    exposure.model_performance_weekly,
    exposure.drift_model_impact,
    responses.response_rate_by_category,
    responses.response_model_decay,
    snapshots.stream_drift_history,
    snapshots.stream_crosstab,
    intake.stream_update_intake,
    intake.stream_update_spikes,
    intake.stream_source_silences,
    live.stream_live_drift,
    live.stream_value_transitions,
)

JOBS = {job.__name__: job for job in _JOBS}
