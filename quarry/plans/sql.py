"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each statement reads the stored tables as views named after them and
computes exactly what the matching job returns; the tests run both and
compare.  The statements live beside the jobs they describe and are
gathered here by name.
"""

from __future__ import annotations

from quarry.plans import delimited, files, numbers, observations, pay, persons, points, sentences, specimens

ORACLES: dict[str, str] = {
    "number_line_totals": numbers.NUMBER_LINE_TOTALS_SQL,
    "number_grand_total": numbers.NUMBER_GRAND_TOTAL_SQL,
    "number_token_rejects": numbers.NUMBER_TOKEN_REJECTS_SQL,
    "person_json_report": persons.PERSON_JSON_REPORT_SQL,
    "person_age_counts": persons.PERSON_AGE_COUNTS_SQL,
    "person_typed_increment": persons.PERSON_TYPED_INCREMENT_SQL,
    "employee_salary_average": persons.EMPLOYEE_SALARY_AVERAGE_SQL,
    "top_salaries": persons.TOP_SALARIES_SQL,
    "highest_salary_employees": persons.HIGHEST_SALARY_EMPLOYEES_SQL,
    "employee_salary_upsert": persons.EMPLOYEE_SALARY_UPSERT_SQL,
    "person_csv_age_average": persons.PERSON_CSV_AGE_AVERAGE_SQL,
    "average_age_by_job": persons.AVERAGE_AGE_BY_JOB_SQL,
    "person_text_name_query": persons.PERSON_TEXT_NAME_QUERY_SQL,
    "teenager_greetings": persons.TEENAGER_GREETINGS_SQL,
    "ingest_person_files": persons.INGEST_PERSON_FILES_SQL,
    "streaming_person_ingest": persons.INGEST_PERSON_FILES_SQL,
    "person_current_profiles": persons.PERSON_CURRENT_PROFILES_SQL,
    "person_name_counts": persons.PERSON_NAME_COUNTS_SQL,
    "infer_person_json_schema": persons.INFER_PERSON_JSON_SCHEMA_SQL,
    "load_specimen_table": specimens.LOAD_SPECIMEN_TABLE_SQL,
    "label_frequency_index": specimens.LABEL_FREQUENCY_INDEX_SQL,
    "specimen_class_profile": specimens.SPECIMEN_CLASS_PROFILE_SQL,
    "measurement_csv_to_libsvm": specimens.MEASUREMENT_CSV_TO_LIBSVM_SQL,
    "exact_roc_curve": specimens.EXACT_ROC_CURVE_SQL,
    "f1_by_threshold": specimens.F1_BY_THRESHOLD_SQL,
    "area_under_roc": specimens.AREA_UNDER_ROC_SQL,
    "best_f1_threshold": specimens.BEST_F1_THRESHOLD_SQL,
    "employee_salary_history": pay.EMPLOYEE_SALARY_HISTORY_SQL,
    "pay_by_job": pay.PAY_BY_JOB_SQL,
    "delimited_file_schemas": delimited.DELIMITED_FILE_SCHEMAS_SQL,
    "landed_file_inventory": files.LANDED_FILE_INVENTORY_SQL,
    "ingest_libsvm_points": points.INGEST_LIBSVM_POINTS_SQL,
    "libsvm_dataset_profile": points.LIBSVM_DATASET_PROFILE_SQL,
    "regression_error_metrics": points.REGRESSION_ERROR_METRICS_SQL,
    "cluster_silhouette": points.CLUSTER_SILHOUETTE_SQL,
    "within_cluster_cost": points.WITHIN_CLUSTER_COST_SQL,
    "class_feature_summary": observations.CLASS_FEATURE_SUMMARY_SQL,
    "weighted_feature_summary": observations.WEIGHTED_FEATURE_SUMMARY_SQL,
    "validate_observations": observations.VALIDATE_OBSERVATIONS_SQL,
    "keyed_train_test_split": observations.KEYED_TRAIN_TEST_SPLIT_SQL,
    "observation_class_sample": observations.OBSERVATION_CLASS_SAMPLE_SQL,
    "categorical_slot_index": observations.CATEGORICAL_SLOT_INDEX_SQL,
    "metrics_by_label": observations.METRICS_BY_LABEL_SQL,
    "weighted_label_metrics": observations.WEIGHTED_LABEL_METRICS_SQL,
    "feature_correlation_matrices": observations.FEATURE_CORRELATION_MATRICES_SQL,
    "sentence_tokens": sentences.SENTENCE_TOKENS_SQL,
    "term_document_frequency": sentences.TERM_DOCUMENT_FREQUENCY_SQL,
    "top_terms_by_label": sentences.TOP_TERMS_BY_LABEL_SQL,
    "sentence_count_vectors": sentences.SENTENCE_COUNT_VECTORS_SQL,
    "saved_vocabularies": sentences.SAVED_VOCABULARIES_SQL,
    "duplicate_text_groups": sentences.DUPLICATE_TEXT_GROUPS_SQL,
    "ingest_sentence_feed": sentences.INGEST_SENTENCE_FEED_SQL,
    "streaming_word_counts": sentences.STREAMING_WORD_COUNTS_SQL,
    "hourly_sentence_counts": sentences.HOURLY_SENTENCE_COUNTS_SQL,
    "streaming_number_totals": numbers.NUMBER_GRAND_TOTAL_SQL,
}
