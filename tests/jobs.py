"""Jobs that have expected-result SQL, with the SQL each is compared against."""

from vitalspark.plans import articles, back_office, catalog, climate, dashboard, health_stats, medical, pages, registry, warehouse, weather

ORACLES = {
    "admin_lists": (back_office.admin_lists, back_office.ADMIN_LISTS_SQL),
    "catalog_history": (back_office.catalog_history, back_office.CATALOG_HISTORY_SQL),
    "heatwave_periods": (climate.heatwave_periods, climate.HEATWAVE_SQL),
    "medical_resource_equity": (medical.medical_resource_equity, medical.MEDICAL_RESOURCE_EQUITY_SQL),
    "indicator_source_conflicts": (health_stats.indicator_source_conflicts, health_stats.INDICATOR_SOURCE_CONFLICTS_SQL),
    "medical_warehouse": (warehouse.medical_warehouse, warehouse.MEDICAL_SUMMARY_SQL),
    "health_stat_warehouse": (warehouse.health_stat_warehouse, warehouse.HEALTH_STAT_SUMMARY_SQL),
    "industry_warehouse": (warehouse.industry_warehouse, warehouse.INDUSTRY_SUMMARY_SQL),
    "weather_warehouse": (warehouse.weather_warehouse, warehouse.WEATHER_SUMMARY_SQL),
    "contents_warehouse": (warehouse.contents_warehouse, warehouse.CONTENTS_SUMMARY_SQL),
    "distinct_weather_rows": (warehouse.distinct_weather_rows, warehouse.DISTINCT_WEATHER_SQL),
    "health_stat_distinct_rows": (warehouse.health_stat_distinct_rows, warehouse.HEALTH_STAT_DISTINCT_SQL),
    "institution_by_region": (dashboard.institution_by_region, dashboard.INSTITUTION_BY_REGION_SQL),
    "medical_resources_chart": (dashboard.medical_resources_chart, dashboard.MEDICAL_RESOURCES_CHART_SQL),
    "institution_type": (dashboard.institution_type, dashboard.INSTITUTION_TYPE_SQL),
    "medical_period_summary": (dashboard.medical_period_summary, dashboard.MEDICAL_PERIOD_SUMMARY_SQL),
    "content_trend": (dashboard.content_trend, dashboard.CONTENT_TREND_SQL),
    "extract_dates": (articles.extract_dates, articles.EXTRACT_DATES_SQL),
    "clean_urls": (articles.clean_urls, articles.CLEAN_URLS_SQL),
    "keep_first_url": (articles.keep_first_url, articles.KEEP_FIRST_URL_SQL),
    "assign_content_ids": (articles.assign_content_ids, articles.ASSIGN_CONTENT_IDS_SQL),
    "keep_longest_summary": (articles.keep_longest_summary, articles.KEEP_LONGEST_SUMMARY_SQL),
    "truncate_summaries": (articles.truncate_summaries, articles.TRUNCATE_SUMMARIES_SQL),
    "sort_articles": (articles.sort_articles, articles.SORT_ARTICLES_SQL),
    "latest_per_type": (articles.latest_per_type, articles.LATEST_PER_TYPE_SQL),
    "enforce_domain": (articles.enforce_domain, articles.ENFORCE_DOMAIN_SQL),
    "infer_content_type": (articles.infer_content_type, articles.INFER_CONTENT_TYPE_SQL),
    "attach_category": (catalog.attach_category, catalog.ATTACH_CATEGORY_SQL),
    "resource_category_counts": (catalog.resource_category_counts, catalog.RESOURCE_CATEGORY_COUNTS_SQL),
    "catalog_counts": (catalog.catalog_counts, catalog.CATALOG_COUNTS_SQL),
    "page_resources": (catalog.page_resources, catalog.PAGE_RESOURCES_SQL),
    "list_catalog": (catalog.list_catalog, catalog.LIST_CATALOG_SQL),
    "catalog_delete": (catalog.catalog_delete, catalog.CATALOG_DELETE_SQL),
    "catalog_change_merge": (catalog.catalog_change_merge, catalog.CATALOG_CHANGE_MERGE_SQL),
    "append_rows": (catalog.append_rows, catalog.APPEND_ROWS_SQL),
    "reload_table": (catalog.reload_table, catalog.RELOAD_TABLE_SQL),
    "contents_catalog_import": (catalog.contents_catalog_import, catalog.CONTENTS_CATALOG_IMPORT_SQL),
    "page_contents": (catalog.page_contents, catalog.PAGE_CONTENTS_SQL),
    "keyword_search": (catalog.keyword_search, catalog.KEYWORD_SEARCH_SQL),
    "add_rates": (medical.add_rates, medical.ADD_RATES_SQL),
    "build_keys": (medical.build_keys, medical.BUILD_KEYS_SQL),
    "complete_panel": (medical.complete_panel, medical.COMPLETE_PANEL_SQL),
    "find_unmatched_metrics": (medical.find_unmatched_metrics, medical.FIND_UNMATCHED_METRICS_SQL),
    "map_province_codes": (medical.map_province_codes, medical.MAP_PROVINCE_CODES_SQL),
    "preview_table": (medical.preview_table, medical.PREVIEW_TABLE_SQL),
    "missing_profile": (medical.missing_profile, medical.MISSING_PROFILE_SQL),
    "value_distribution": (medical.value_distribution, medical.VALUE_DISTRIBUTION_SQL),
    "parse_numbers": (medical.parse_numbers, medical.PARSE_NUMBERS_SQL),
    "keep_last_indicator": (medical.keep_last_indicator, medical.KEEP_LAST_INDICATOR_SQL),
    "normalize_registry_text": (medical.normalize_registry_text, medical.NORMALIZE_REGISTRY_TEXT_SQL),
    "hourly_latest_reading": (weather.hourly_latest_reading, weather.HOURLY_LATEST_READING_SQL),
    "weather_collect_monthly": (weather.weather_collect_monthly, weather.WEATHER_COLLECT_MONTHLY_SQL),
    "weather_quality_report": (weather.weather_quality_report, weather.WEATHER_QUALITY_REPORT_SQL),
    "null_non_finite": (weather.null_non_finite, weather.NULL_NON_FINITE_SQL),
    "add_period_keys": (weather.add_period_keys, weather.ADD_PERIOD_KEYS_SQL),
    "source_manifest": (registry.source_manifest, registry.SOURCE_MANIFEST_SQL),
    "classify_trials": (registry.classify_trials, registry.CLASSIFY_TRIALS_SQL),
    "classify_listings": (registry.classify_listings, registry.CLASSIFY_LISTINGS_SQL),
    "classify_drugs": (registry.classify_drugs, registry.CLASSIFY_DRUGS_SQL),
    "harmonize_status": (registry.harmonize_status, registry.HARMONIZE_STATUS_SQL),
    "keep_first_complete": (registry.keep_first_complete, registry.KEEP_FIRST_COMPLETE_SQL),
    "read_registry_records": (registry.read_registry_records, registry.READ_REGISTRY_RECORDS_SQL),
    "flatten_devices": (registry.flatten_devices, registry.FLATTEN_DEVICES_SQL),
    "flatten_trials": (registry.flatten_trials, registry.FLATTEN_TRIALS_SQL),
    "flatten_listings": (registry.flatten_listings, registry.FLATTEN_LISTINGS_SQL),
    "flatten_drugs": (registry.flatten_drugs, registry.FLATTEN_DRUGS_SQL),
    "scale_units": (medical.scale_units, medical.SCALE_UNITS_SQL),
    "normalize_dates": (medical.normalize_dates, medical.NORMALIZE_DATES_SQL),
    "take_quota": (registry.take_quota, registry.TAKE_QUOTA_SQL),
    "filter_article_urls": (pages.filter_article_urls, pages.FILTER_ARTICLE_URLS_SQL),
    "union_registry_sources": (registry.union_registry_sources, registry.UNION_REGISTRY_SOURCES_SQL),
    "reconcile_layers": (warehouse.reconcile_layers, warehouse.RECONCILE_LAYERS_SQL),
    "validate_medical_panel": (medical.validate_medical_panel, medical.VALIDATE_MEDICAL_PANEL_SQL),
    "contents_monthly_extended": (warehouse.contents_monthly_extended, warehouse.CONTENTS_MONTHLY_EXTENDED_SQL),
    "industry_distinct_rows": (warehouse.industry_distinct_rows, warehouse.INDUSTRY_DISTINCT_SQL),
    "contents_distinct_rows": (warehouse.contents_distinct_rows, warehouse.CONTENTS_DISTINCT_SQL),
    "medical_distinct_rows": (warehouse.medical_distinct_rows, warehouse.MEDICAL_DISTINCT_SQL),
    "medical_strict_panel": (warehouse.medical_strict_panel, warehouse.MEDICAL_STRICT_SQL),
    "check_chart_tables": (dashboard.check_chart_tables, dashboard.CHECK_CHART_TABLES_SQL),
    "weather_incremental_warehouse": (weather.weather_incremental_warehouse, weather.INCREMENTAL_WAREHOUSE_SQL),
}
