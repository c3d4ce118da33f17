"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from helpers import assert_query_matches_sql
from ledgerlens.plans import arrivals, customers, preparation, products, profiles, workbooks

JOBS = [
    (preparation, "quality_audit", "QUALITY_AUDIT_SQL"),
    (preparation, "exact_duplicate_removal", "EXACT_DUPLICATE_REMOVAL_SQL"),
    (preparation, "clean_store_lines", "CLEAN_LINES_SQL"),
    (preparation, "identified_sales", "IDENTIFIED_SALES_SQL"),
    (preparation, "check_clean_lines", "CHECK_CLEAN_LINES_SQL"),
    (preparation, "check_stored_table", "CHECK_STORED_TABLE_SQL"),
    (preparation, "check_table_contract", "CHECK_TABLE_CONTRACT_SQL"),
    (preparation, "csv_round_trip", "CLEAN_LINES_SQL"),
    (preparation, "clustered_table_write", "CLEAN_LINES_SQL"),
    (preparation, "typed_table_reload", "CLEAN_LINES_SQL"),
    (profiles, "field_profile", "FIELD_PROFILE_SQL"),
    (profiles, "type_summary", "TYPE_SUMMARY_SQL"),
    (profiles, "weekday_summary", "WEEKDAY_SUMMARY_SQL"),
    (profiles, "country_summary", "COUNTRY_SUMMARY_SQL"),
    (profiles, "top_countries", "TOP_COUNTRIES_SQL"),
    (profiles, "category_share", "CATEGORY_SHARE_SQL"),
    (profiles, "absent_weekdays", "ABSENT_WEEKDAYS_SQL"),
    (profiles, "invoice_totals", "INVOICE_TOTALS_SQL"),
    (profiles, "sales_extremes", "SALES_EXTREMES_SQL"),
    (profiles, "sales_visual_data", "SALES_VISUAL_DATA_SQL"),
    (profiles, "eda_profile_report", "EDA_PROFILE_REPORT_SQL"),
    (customers, "sale_rfm", "SALE_RFM_SQL"),
    (customers, "net_rfm", "NET_RFM_SQL"),
    (customers, "signed_log_rfm", "SIGNED_LOG_RFM_SQL"),
    (customers, "scaled_rfm_features", "SCALED_RFM_FEATURES_SQL"),
    (customers, "check_rfm_features", "CHECK_RFM_FEATURES_SQL"),
    (customers, "describe_numeric", "DESCRIBE_NUMERIC_SQL"),
    (customers, "silhouette_score", "SILHOUETTE_SCORE_SQL"),
    (customers, "cluster_profile", "CLUSTER_PROFILE_SQL"),
    (customers, "segment_extremes", "SEGMENT_EXTREMES_SQL"),
    (products, "top_products", "TOP_PRODUCTS_SQL"),
    (products, "top_cooccurrence_matrix", "TOP_COOCCURRENCE_MATRIX_SQL"),
    (products, "merchandise_baskets", "MERCHANDISE_BASKETS_SQL"),
    (products, "basket_incidence", "BASKET_INCIDENCE_SQL"),
    (products, "product_pair_counts", "PRODUCT_PAIR_COUNTS_SQL"),
    (products, "product_labels", "PRODUCT_LABELS_SQL"),
    (products, "strongest_pairs", "STRONGEST_PAIRS_SQL"),
    (products, "check_cooccurrence", "CHECK_COOCCURRENCE_SQL"),
    (products, "product_graph_edges", "PRODUCT_GRAPH_EDGES_SQL"),
    (products, "connected_components", "CONNECTED_COMPONENTS_SQL"),
    (products, "giant_component", "GIANT_COMPONENT_SQL"),
    (products, "threshold_sweep", "THRESHOLD_SWEEP_SQL"),
    (products, "graph_summary", "GRAPH_SUMMARY_SQL"),
    (products, "modularity", "MODULARITY_SQL"),
    (products, "community_graph", "COMMUNITY_GRAPH_SQL"),
    (products, "normalized_laplacian", "NORMALIZED_LAPLACIAN_SQL"),
    (arrivals, "invoice_arrivals", "INVOICE_ARRIVALS_SQL"),
    (arrivals, "arrival_process_analysis", "ARRIVAL_PROCESS_ANALYSIS_SQL"),
    (arrivals, "check_daily_counts", "CHECK_DAILY_COUNTS_SQL"),
    (arrivals, "dispersion_statistics", "DISPERSION_STATISTICS_SQL"),
    (arrivals, "count_autocorrelations", "COUNT_AUTOCORRELATIONS_SQL"),
    (arrivals, "weekday_statistics", "WEEKDAY_STATISTICS_SQL"),
    (arrivals, "interarrival_statistics", "INTERARRIVAL_STATISTICS_SQL"),
    (arrivals, "weekday_dispersion", "WEEKDAY_DISPERSION_SQL"),
    (arrivals, "within_day_interarrivals", "WITHIN_DAY_INTERARRIVALS_SQL"),
    (arrivals, "activity_states", "ACTIVITY_STATES_SQL"),
    (arrivals, "state_summary", "STATE_SUMMARY_SQL"),
    (arrivals, "markov_activity_analysis", "MARKOV_ACTIVITY_ANALYSIS_SQL"),
    (arrivals, "transition_statistics", "TRANSITION_STATISTICS_SQL"),
    (arrivals, "holdout_split", "HOLDOUT_SPLIT_SQL"),
    (arrivals, "forecast_metrics", "FORECAST_METRICS_SQL"),
    (arrivals, "country_naive_metrics", "COUNTRY_NAIVE_METRICS_SQL"),
    (arrivals, "country_arrival_dispersion", "COUNTRY_ARRIVAL_DISPERSION_SQL"),
    (arrivals, "country_activity_transitions", "COUNTRY_ACTIVITY_TRANSITIONS_SQL"),
    (workbooks, "ingest_workbook_exports", "INGEST_WORKBOOK_EXPORTS_SQL"),
    (workbooks, "resent_row_dedup", "RESENT_ROW_DEDUP_SQL"),
    (workbooks, "daily_country_sales", "DAILY_COUNTRY_SALES_SQL"),
]


@pytest.mark.parametrize("module,job,sql", JOBS, ids=[j for _, j, _ in JOBS])
def test_job_matches_reference_sql(spark, sf_dir, module, job, sql):
    assert_query_matches_sql(getattr(module, job)(spark, sf_dir), sf_dir, getattr(module, sql))


# The odd tables hold nulls, repeated rows and repeated keys.
ODD_JOBS = [
    (preparation, "quality_audit", "QUALITY_AUDIT_SQL"),
    (preparation, "clean_store_lines", "CLEAN_LINES_SQL"),
    (profiles, "field_profile", "FIELD_PROFILE_SQL"),
    (profiles, "eda_profile_report", "EDA_PROFILE_REPORT_SQL"),
    (profiles, "invoice_totals", "INVOICE_TOTALS_SQL"),
    (customers, "sale_rfm", "SALE_RFM_SQL"),
    (products, "product_pair_counts", "PRODUCT_PAIR_COUNTS_SQL"),
    (products, "product_labels", "PRODUCT_LABELS_SQL"),
    (arrivals, "interarrival_statistics", "INTERARRIVAL_STATISTICS_SQL"),
    (arrivals, "markov_activity_analysis", "MARKOV_ACTIVITY_ANALYSIS_SQL"),
    (workbooks, "ingest_workbook_exports", "INGEST_WORKBOOK_EXPORTS_SQL"),
    (workbooks, "resent_row_dedup", "RESENT_ROW_DEDUP_SQL"),
]


@pytest.mark.parametrize("module,job,sql", ODD_JOBS, ids=[j for _, j, _ in ODD_JOBS])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, module, job, sql):
    import os

    odd = os.path.join(data_root, "odd")
    assert_query_matches_sql(getattr(module, job)(spark, odd), odd, getattr(module, sql))
