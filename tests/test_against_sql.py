import pytest

from barforge.plans import (bars, bars_sql, dataset, factors, master, master_sql, refresh, refresh_sql,
                            research, research_sql, snapshot, streams, streams_sql)
from tests.sqlcheck import compare, duck

CASES = [
    ("bar_dedup", bars.bar_dedup, bars_sql.DEDUPLICATED_BARS, None),
    ("clean_bars", bars.clean_bars, bars_sql.CLEANED_BARS, None),
    ("ohlcv_rule_violations", bars.ohlcv_rule_violations, bars_sql.RULE_VIOLATIONS, None),
    ("bar_quality_report", bars.bar_quality_report, bars_sql.BAR_QUALITY, None),
    ("returns_and_labels", bars.returns_and_labels, bars_sql.RETURNS_AND_LABELS, None),
    ("price_factors", factors.price_factors, bars_sql.PRICE_FACTORS, None),
    ("volume_factors", factors.volume_factors, bars_sql.VOLUME_FACTORS, None),
    ("labels", factors.labels, bars_sql.LABELS, None),
    ("volatility_factors", factors.volatility_factors, bars_sql.VOLATILITY_FACTORS, None),
    ("macd", factors.macd, bars_sql.MACD_VALUES, None),
    ("rsi", factors.rsi, bars_sql.RSI_VALUES, None),
    ("atr", factors.atr, bars_sql.ATR_VALUES, None),
    ("technical_factors", factors.technical_factors, bars_sql.TECHNICAL_FACTORS, None),
    ("unscaled_dataset", dataset.unscaled_dataset, bars_sql.UNSCALED_DATASET, None),
    ("complete_feature_rows", dataset.complete_feature_rows, bars_sql.COMPLETE_FEATURE_ROWS, None),
    ("robust_scaler_fit", dataset.robust_scaler_fit, bars_sql.SCALER_PARAMETERS, None),
    ("factor_dataset", dataset.factor_dataset, bars_sql.SCALED_DATASET, None),
    ("factor_dataset_symbol", dataset.factor_dataset_symbol, bars_sql.SCALED_DATASET_ONE_SYMBOL, None),
    ("factor_layer_extension", dataset.factor_layer_extension, bars_sql.EXTENDED_DATASET, None),
    ("dataset_yield_report", dataset.dataset_yield_report, bars_sql.DATASET_YIELD, None),
    ("robust_scale_train_range", dataset.robust_scale_train_range,
     bars_sql.SCALED_ON_TRAINING_RANGE, None),
    ("master_validate", master.master_validate, master_sql.MASTER_ISSUES, None),
    ("master_validate_all", master.master_validate_all, master_sql.MASTER_ISSUES_PER_SNAPSHOT, None),
    ("validation_verdict", master.validation_verdict, master_sql.VALIDATION_VERDICT, None),
    ("master_clean", master.master_clean, master_sql.CLEANED_MASTER, None),
    ("cleanup_report", master.cleanup_report, master_sql.CLEANUP_REPORT, None),
    ("snapshot_diff", master.snapshot_diff, master_sql.SNAPSHOT_CHANGES, None),
    ("provider_diff", master.provider_diff, master_sql.PROVIDER_CHANGES, None),
    ("master_drift_check", master.master_drift_check, master_sql.DRIFT_ISSUES, None),
    ("master_symbols", master.master_symbols, master_sql.SYMBOL_LIST, None),
    ("code_exchange", master.code_exchange, master_sql.CODE_EXCHANGES, None),
    ("list_date_normalize", master.list_date_normalize, master_sql.LISTING_DATES, None),
    ("listing_union", master.listing_union, master_sql.UNIONED_LISTINGS, None),
    ("listing_gaps", master.listing_gaps, master_sql.LISTING_GAPS, None),
    ("master_from_listings", master.master_from_listings, master_sql.MASTER_FROM_LISTINGS, None),
    ("refresh_universe", refresh.refresh_universe, refresh_sql.REFRESH_WINDOWS, None),
    ("universe_top_k", refresh.universe_top_k, refresh_sql.FIRST_HUNDRED_CODES, None),
    ("daily_bar_refresh", refresh.daily_bar_refresh, refresh_sql.REFRESH_STATUSES, None),
    ("refresh_report", refresh.refresh_report, refresh_sql.REFRESH_SUMMARY, None),
    ("store_coverage", refresh.store_coverage, refresh_sql.STORED_COVERAGE, None),
    ("retry_universe", refresh.retry_universe, refresh_sql.RETRY_CODES, None),
    ("refresh_retry_failed", refresh.refresh_retry_failed, refresh_sql.RETRIED_STATUSES, None),
    ("latest_vendor_response", refresh.latest_vendor_response, refresh_sql.LATEST_RESPONSES, None),
    ("landing_run_summary", refresh.landing_run_summary, refresh_sql.LANDING_BY_RUN, None),
    ("vendor_bar_normalize", refresh.vendor_bar_normalize, refresh_sql.NORMALIZED_VENDOR_BARS, None),
    ("vendor_row_quarantine", refresh.vendor_row_quarantine, refresh_sql.QUARANTINED_ROWS, None),
    ("snapshot_read", snapshot.snapshot_read, refresh_sql.PINNED_BARS, None),
    ("snapshot_missing_symbols", snapshot.snapshot_missing_symbols, refresh_sql.SYMBOLS_WITHOUT_BARS, None),
    ("fetch_status_stream", streams.fetch_status_stream, refresh_sql.FETCH_STATUS, None),
    ("daily_end_to_end", refresh.daily_end_to_end, refresh_sql.REFRESHED_DATASET, None),
    ("vendor_stream_upsert", streams.vendor_stream_upsert, refresh_sql.UPSERTED_BARS, None),
    ("quote_pages_stream_master", streams.quote_pages_stream_master, master_sql.MASTER_FROM_PAGES, None),
    ("master_from_quote_pages", master.master_from_quote_pages, master_sql.MASTER_FROM_PAGES, None),
    ("quote_missing_pages", master.quote_missing_pages, master_sql.MISSING_PAGES, None),
    ("master_refresh_and_clean", master.master_refresh_and_clean, master_sql.CLEANED_PAGE_MASTER, None),
    ("bar_cleaning_report", bars.bar_cleaning_report, bars_sql.CLEANING_REPORT, None),
    ("stream_store_compaction", streams.stream_store_compaction, streams_sql.STORED_AGES, None),
    ("price_readjustments", refresh.price_readjustments, refresh_sql.READJUSTMENTS, None),
    ("refresh_window_gaps", refresh.refresh_window_gaps, refresh_sql.WINDOW_GAPS, None),
    ("snapshot_dataset_diff", snapshot.snapshot_dataset_diff, refresh_sql.DATASET_CHANGES, None),
    ("master_candidate_gate", master.master_candidate_gate, master_sql.CANDIDATE_ISSUES, None),
    ("cross_section_ranks", research.cross_section_ranks, research_sql.RANKS_WITHIN_DAYS, None),
    ("factor_ic_report", research.factor_ic_report, research_sql.PREDICTIVE_POWER, None),
    ("walk_forward_dataset", research.walk_forward_dataset, research_sql.WALK_FORWARD_FOLDS, None),
    ("weekly_monthly_bars", bars.weekly_monthly_bars, bars_sql.PERIOD_BARS, None),
    ("market_index", bars.market_index, bars_sql.MARKET_OVERVIEW, None),
    ("point_in_time_bars", refresh.point_in_time_bars, refresh_sql.BAR_VERSIONS, None),
    ("correlated_peers", research.correlated_peers, research_sql.CLOSEST_PEERS, None),
    ("incremental_features", refresh.incremental_features, refresh_sql.NEW_BAR_FEATURES, None),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("name,query,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, tables, name, query, sql, columns):
    path, con = tables
    compare(query(spark, path), con, sql, columns)
