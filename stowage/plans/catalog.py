"""Catalog of the named jobs, for command-line runs and the test suite."""

from __future__ import annotations

from stowage.plans import cleaning, companions, comparisons, distributions, features, fills, groups, ingest, missing, modelling, profile

JOBS = {
    # group cohesion
    "deck_transport_share": groups.deck_transport_share,
    "group_size_distribution": groups.group_size_distribution,
    "group_outcome_unanimity": groups.group_outcome_unanimity,
    "group_distinct_values": groups.group_distinct_values,
    "vip_group_counts": groups.vip_group_counts,
    "vip_group_members": groups.vip_group_members,
    "group_spender_rates": groups.group_spender_rates,
    "single_spender_members": groups.single_spender_members,
    "group_mean_per_row": groups.group_mean_per_row,
    # per-passenger features
    "parse_group_key": features.parse_group_key,
    "split_cabin": features.split_cabin,
    "spend_total": features.spend_total,
    "spend_total_strict": features.spend_total_strict,
    "log_spend": features.log_spend,
    "log_space_total": features.log_space_total,
    "indicator_flags": features.indicator_flags,
    "age_bands": features.age_bands,
    "drop_outliers": features.drop_outliers,
    "incomplete_rows": features.incomplete_rows,
    # profiles
    "schema_profile": profile.schema_profile,
    "describe_numeric": profile.describe_numeric,
    "describe_categorical": profile.describe_categorical,
    "value_counts": profile.category_value_counts,
    "key_multiplicity": profile.key_multiplicity,
    "spend_shares": profile.spend_shares,
    "crosstab_counts": profile.crosstab_counts,
    "category_share": profile.category_share,
    "sleeper_spend_audit": profile.sleeper_spend_audit,
    "grouped_spend_stats": profile.grouped_spend_stats,
    "deck_spend_composition": profile.deck_spend_composition,
    "correlation_matrix": profile.correlation_matrix,
    "top_values": profile.top_values,
    "decks_by_spend": profile.decks_by_spend,
    "transported_rate_by_category": profile.transported_rate_by_category,
    "train_test_drift": profile.train_test_drift,
    "awake_nonspender_rates": profile.awake_nonspender_rates,
    # missing values
    "null_counts": missing.null_counts,
    "row_completeness": missing.row_completeness,
    "nulls_per_row": missing.nulls_per_row,
    "null_pattern_map": missing.null_pattern_map,
    "null_correlation": missing.null_correlation,
    "rule_coverage": missing.rule_coverage,
    "find_fill_rules": missing.find_fill_rules,
    # single fill rules
    "fill_constants": fills.fill_constants_job,
    "fill_zero_when_asleep": fills.fill_zero_when_asleep,
    "fill_sleep_from_spend": fills.fill_sleep_from_spend,
    "fill_child_spend": fills.fill_child_spend,
    "fill_planet_from_deck": fills.fill_planet_from_deck,
    "fill_sleep_from_age": fills.fill_sleep_from_age,
    "fill_group_mode": fills.fill_group_mode,
    "fill_zero_when_rest_zero": fills.fill_zero_when_rest_zero,
    "spend_fill_backtest": companions.spend_fill_backtest,
    "fill_deck_median_spend": fills.fill_deck_median_spend,
    "fill_deck_mean_spend": fills.fill_deck_mean_spend,
    "fill_group_mean_spend": fills.fill_group_mean_spend,
    "fill_group_median_spend": fills.fill_group_median_spend,
    "fill_mean_age": fills.fill_mean_age,
    "fill_cohort_mean_age": fills.fill_cohort_mean_age,
    # cleaning recipe
    "prepare_passengers": cleaning.prepare_passengers,
    "impute_passengers": cleaning.impute_passengers,
    "finalize_passengers": cleaning.finalize_passengers,
    "clean_passengers": cleaning.clean_passengers,
    # distributions
    "spend_histogram": distributions.spend_histogram,
    "age_density_by_class": distributions.age_density_by_class,
    "box_stats": distributions.box_stats,
    "violin_profile": distributions.violin_profile,
    "pair_density": distributions.pair_density,
    "point_sample": distributions.point_sample,
    "approx_spend_quantiles": distributions.approx_spend_quantiles,
    # raw export ingestion
    "ingest_passenger_files": ingest.ingest_passenger_files,
    "quarantine_bad_lines": ingest.quarantine_bad_lines,
    # modelling
    "build_model_tables": modelling.build_model_tables,
    "assemble_features": modelling.assemble_features,
    "label_encode": modelling.label_encode,
    "stratified_folds": modelling.stratified_folds,
    "train_forest_predict": modelling.train_forest_predict,
    "train_boosting_predict": modelling.train_boosting_predict,
    "boosting_cross_validation": modelling.boosting_cross_validation,
    "forest_oob_accuracy": modelling.forest_oob_accuracy,
    "best_age_split": modelling.best_age_split,
    "planet_rule_tree": modelling.planet_rule_tree,
    "tree_leaf_profile": modelling.tree_leaf_profile,
    "forest_holdout_accuracy": modelling.forest_holdout_accuracy,
    "boosting_holdout_accuracy": modelling.boosting_holdout_accuracy,
    "share_payer_spend": companions.share_payer_spend,
    "category_fill_backtest": companions.category_fill_backtest,
    "amenity_by_deck": profile.amenity_by_deck,
    "first_passengers": profile.first_passengers,
    "reconcile_exports": ingest.reconcile_exports,
    "predict_from_exports": modelling.predict_from_exports,
    "score_arrivals": modelling.score_arrivals,
    "rank_model_inputs": comparisons.rank_model_inputs,
    "compare_preparations": comparisons.compare_preparations,
    "feature_catalog": modelling.feature_catalog,
    "tune_boosting": modelling.tune_boosting,
}
