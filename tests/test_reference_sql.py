"""Jobs against their reference SQL on DuckDB over the sf0.01 tables."""

import os

import pytest

from tabprep.plans import exams, listings, manifests, passengers, recipes, register, study, tables
from tabprep.streaming import manifest_stream
from tests.reference import compare

CASES = {
    "listings_schema": (listings.listings_schema, listings.LISTINGS_SCHEMA_SQL),
    "listings_column_kinds": (listings.listings_column_kinds, listings.LISTINGS_COLUMN_KINDS_SQL),
    "listings_describe": (listings.listings_describe, listings.LISTINGS_DESCRIBE_SQL),
    "listings_distinct_counts": (listings.listings_distinct_counts, listings.LISTINGS_DISTINCT_COUNTS_SQL),
    "listings_without_negatives": (listings.listings_without_negatives, listings.LISTINGS_WITHOUT_NEGATIVES_SQL),
    "distinct_listings": (listings.distinct_listings, listings.DISTINCT_LISTINGS_SQL),
    "listings_median_filled": (listings.listings_median_filled, listings.LISTINGS_MEDIAN_FILLED_SQL),
    "listings_mode_filled": (listings.listings_mode_filled, listings.LISTINGS_MODE_FILLED_SQL),
    "listings_normalized_text": (listings.listings_normalized_text, listings.LISTINGS_NORMALIZED_TEXT_SQL),
    "cleaned_listings": (listings.cleaned_listings, listings.CLEANED_LISTINGS_SQL),
    "listings_log1p": (listings.listings_log1p, listings.LISTINGS_LOG1P_SQL),
    "price_categories": (listings.price_categories, listings.PRICE_CATEGORIES_SQL),
    "price_per_area": (listings.price_per_area, listings.PRICE_PER_AREA_SQL),
    "listings_iqr_bounds": (listings.listings_iqr_bounds, listings.LISTINGS_IQR_BOUNDS_SQL),
    "price_outliers": (listings.price_outliers, listings.PRICE_OUTLIERS_SQL),
    "listings_without_outliers": (listings.listings_without_outliers, listings.LISTINGS_WITHOUT_OUTLIERS_SQL),
    "price_area_medians": (listings.price_area_medians, listings.PRICE_AREA_MEDIANS_SQL),
    "hard_workers_passing": (exams.hard_workers_passing, exams.HARD_WORKERS_PASSING_SQL),
    "minmax_scaled_scores": (exams.minmax_scaled_scores, exams.MINMAX_SCALED_SCORES_SQL),
    "robust_scaled_scores": (exams.robust_scaled_scores, exams.ROBUST_SCALED_SCORES_SQL),
    "exam_zscores": (exams.exam_zscores, exams.EXAM_ZSCORES_SQL),
    "exam_zscore_outliers": (exams.exam_zscore_outliers, exams.EXAM_ZSCORE_OUTLIERS_SQL),
    "exam_outlier_report": (exams.exam_outlier_report, exams.EXAM_OUTLIER_REPORT_SQL),
    "exam_column_statistics": (exams.exam_column_statistics, exams.EXAM_COLUMN_STATISTICS_SQL),
    "exam_score_mode": (exams.exam_score_mode, exams.EXAM_SCORE_MODE_SQL),
    "exam_percentiles": (exams.exam_percentiles, exams.EXAM_PERCENTILES_SQL),
    "exam_correlations": (exams.exam_correlations, exams.EXAM_CORRELATIONS_SQL),
    "exam_probabilities": (exams.exam_probabilities, exams.EXAM_PROBABILITIES_SQL),
    "exam_histogram": (exams.exam_histogram, exams.EXAM_HISTOGRAM_SQL),
    "exam_box_summary": (exams.exam_box_summary, exams.EXAM_BOX_SUMMARY_SQL),
    "assignment_exam_density": (exams.assignment_exam_density, exams.ASSIGNMENT_EXAM_DENSITY_SQL),
    "preview_passengers": (passengers.preview_passengers, passengers.PREVIEW_PASSENGERS_SQL),
    "passenger_null_counts": (passengers.passenger_null_counts, passengers.PASSENGER_NULL_COUNTS_SQL),
    "embarked_counts": (passengers.embarked_counts, passengers.EMBARKED_COUNTS_SQL),
    "survival_counts": (passengers.survival_counts, passengers.SURVIVAL_COUNTS_SQL),
    "title_counts": (passengers.title_counts, passengers.TITLE_COUNTS_SQL),
    "passenger_profile": (passengers.passenger_profile, passengers.PASSENGER_PROFILE_SQL),
    "drop_identity_columns": (passengers.drop_identity_columns, passengers.DROP_IDENTITY_COLUMNS_SQL),
    "age_filled_with_fare_median": (passengers.age_filled_with_fare_median,
                                    passengers.AGE_FILLED_WITH_FARE_MEDIAN_SQL),
    "rounded_passengers": (passengers.rounded_passengers, passengers.ROUNDED_PASSENGERS_SQL),
    "family_sizes": (passengers.family_sizes, passengers.FAMILY_SIZES_SQL),
    "alone_flags": (passengers.alone_flags, passengers.ALONE_FLAGS_SQL),
    "passenger_titles": (passengers.passenger_titles, passengers.PASSENGER_TITLES_SQL),
    "name_lengths": (passengers.name_lengths, passengers.NAME_LENGTHS_SQL),
    "sex_codes": (passengers.sex_codes, passengers.SEX_CODES_SQL),
    "csv_round_trip": (passengers.csv_round_trip, passengers.CSV_ROUND_TRIP_SQL),
    "table_shapes": (tables.table_shapes, tables.TABLE_SHAPES_SQL),
    "duplicate_rows_per_table": (tables.duplicate_rows_per_table, tables.DUPLICATE_ROWS_PER_TABLE_SQL),
    "feature_correlations": (study.feature_correlations, study.FEATURE_CORRELATIONS_SQL),
    "polynomial_feature_table": (study.polynomial_feature_table, study.POLYNOMIAL_FEATURE_TABLE_SQL),
    "exam_statistics_report": (recipes.exam_statistics_report, recipes.EXAM_STATISTICS_REPORT_SQL),
    "raw_quality_report": (tables.raw_quality_report, tables.RAW_QUALITY_REPORT_SQL),
    "manifest_file_audit": (manifests.manifest_file_audit, manifests.MANIFEST_FILE_AUDIT_SQL),
    "student_scores": (exams.student_scores, exams.STUDENT_SCORES_SQL),
    "passenger_features": (passengers.passenger_features, passengers.PASSENGER_FEATURES_SQL),
    "ticket_companions": (passengers.ticket_companions, passengers.TICKET_COMPANIONS_SQL),
    "manifest_drift": (register.manifest_drift, register.MANIFEST_DRIFT_SQL),
    "passenger_register": (register.passenger_register, register.PASSENGER_REGISTER_SQL),
    "late_manifest_files": (manifests.late_manifest_files, manifests.LATE_MANIFEST_FILES_SQL),
    "manifest_age_fare": (manifests.manifest_age_fare, manifests.MANIFEST_AGE_FARE_SQL),
    "scan_manifests": (manifests.scan_manifests, manifests.SCAN_MANIFESTS_SQL),
    "ingest_manifests": (manifests.ingest_manifests, manifests.INGEST_MANIFESTS_SQL),
    "stream_ingest_job": (manifest_stream.stream_ingest_job, manifest_stream.STREAM_INGEST_SQL),
    "stream_quality_job": (manifest_stream.stream_quality_job, manifest_stream.STREAM_QUALITY_SQL),
    "survival_rates": (passengers.survival_rates, passengers.SURVIVAL_RATES_SQL),
    "comparable_prices": (listings.comparable_prices, listings.COMPARABLE_PRICES_SQL),
    "price_by_group": (listings.price_by_group, listings.PRICE_BY_GROUP_SQL),
}

SCALES = [s for s in os.environ.get("TABPREP_SQL_SCALES", "sf0.01,odd").split(",") if s]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    folder = os.path.join(data_root, scale)
    compare(job(spark, folder), folder, sql)

