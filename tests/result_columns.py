"""Expected output schema of each query, which downstream consumers depend on."""

RESULT_COLUMNS = {
    "annual_norm_compliance": (
        "station_id string, parameter string, year int, annual_mean double, coverage double,"
        " verdict string"
    ),
    "approx_active_stations": (
        "parameter string, day date, row_count bigint, stations_7d bigint, stations_30d bigint"
    ),
    "approx_value_quantiles": (
        "parameter string, unit string, day date, readings bigint, p50 double, p90 double,"
        " p98 double"
    ),
    "attribute_dictionary": (
        "entry_id bigint, dictionary array<struct<key:string,value:string>>, overwritten int"
    ),
    "attribute_key_filter": (
        "entry_id bigint, mode string, kept array<struct<key:string,value:string>>,"
        " remaining array<struct<key:string,value:string>>"
    ),
    "attribute_key_rename": (
        "entry_id bigint, mode string, new_key string, old_key string, value string, sources int"
    ),
    "backfill_month_requests": (
        "id bigint, request_no int, sensor_no int, parameter string, from_day date, to_day date"
    ),
    "checkpoint_advance": "station_id string, old_mark string, new_mark string, advanced boolean",
    "checkpoint_audit": (
        "station_id string, mark timestamp, newest timestamp, drift_seconds bigint, status string"
    ),
    "checkpoint_restore": "station_id string, last_date string, file_id bigint, copies bigint",
    "colocated_site_groups": "id bigint, site_id bigint, site_size bigint",
    "create_and_load_tables": (
        "table_name string, station_id string, row_count bigint, null_values bigint,"
        " first_day date, last_day date"
    ),
    "cumulative_exposure": (
        "station_id string, parameter string, unit string, day date, day_value double,"
        " running_total double, days_so_far int"
    ),
    "daily_average": (
        "station_id string, name string, day date, avg_value float, unit string, parameter string"
    ),
    "daily_average_common_unit": (
        "station_id string, parameter string, day date, avg_value double, readings bigint,"
        " converted bigint"
    ),
    "daily_average_local_day": (
        "station_id string, name string, day date, avg_value float, unit string,"
        " parameter string, readings bigint, day_hours int"
    ),
    "daily_average_station_day_key": (
        "station_id string, name string, day date, avg_value float, unit string,"
        " parameter string, groups_lost bigint"
    ),
    "daily_average_touched_days": (
        "station_id string, name string, day date, avg_value float, unit string,"
        " parameter string, readings bigint"
    ),
    "daily_average_upsert": (
        "station_id string, name string, day date, avg_value float, unit string,"
        " parameter string, change string"
    ),
    "daily_completeness": "station_id string, parameter string, day date, hours int, status string",
    "daily_csv_exchange": (
        "station_id string, name string, day date, avg_value float, unit string,"
        " parameter string, header array<string>"
    ),
    "daily_table_reconcile": (
        "station_id string, name string, day date, unit string, parameter string, status string,"
        " stored_value float, fresh_value double"
    ),
    "dominant_pollutant": (
        "station_id string, day date, parameter string, ratio double, pollutants int,"
        " pollutants_above int"
    ),
    "exceedance_episodes": (
        "station_id string, parameter string, first_day date, last_day date, days int,"
        " mean_value double, peak_value double"
    ),
    "exceedance_warning": "station_id string, day date, exceeded boolean, probability double",
    "feed_corrections": (
        "record_id bigint, station_id string, parameter string, measure_date timestamp,"
        " version int, old_value float, new_value float, seconds_later double"
    ),
    "feed_late_arrivals": (
        "station_id string, records bigint, over_a_day bigint, behind_mark bigint,"
        " median_delay double, max_delay double"
    ),
    "feed_validation": (
        "record_id bigint, station_id string, status string, value float, unit string,"
        " parameter string, measure_date timestamp"
    ),
    "feed_value_counts": (
        "parameter string, value string, occurrences bigint, stations bigint, share double"
    ),
    "firmware_version_order": "entry_id bigint, sensor_no int, firmware string, sort_no bigint",
    "first_run_from_catalogue": (
        "station_id string, name string, day date, avg_value float, unit string,"
        " parameter string, readings bigint"
    ),
    "hourly_gap_fill": (
        "station_id string, parameter string, unit string, hour_start timestamp, value double,"
        " interpolated boolean"
    ),
    "hourly_wide_table": (
        "station_id string, hour_start timestamp, pm25 double, pm10 double, o3 double,"
        " no2 double, so2 double, co double, fine_share double"
    ),
    "incremental_ingest": (
        "station_id string, name string, value float, unit string, parameter string,"
        " measure_date timestamp"
    ),
    "ingest_page_plan": (
        "station_id string, run_no int, page int, records bigint, first_instant timestamp,"
        " last_instant timestamp, last_record_id bigint"
    ),
    "ingest_resume_points": (
        "station_id string, run_no int, stop_page int, outcome string, pages_read bigint,"
        " resume_from timestamp"
    ),
    "ingest_run_metrics": (
        "run_hour timestamp, delivered bigint, records bigint, stations bigint, rejected bigint,"
        " new_readings bigint, seen_again bigint"
    ),
    "ingest_station_instant_key": (
        "station_id string, measure_date timestamp, record_id bigint, parameter string,"
        " unit string, value float, parameters_lost bigint"
    ),
    "latest_readings": (
        "station_id string, name string, value float, unit string, parameter string,"
        " measure_date timestamp, recency int"
    ),
    "locality_limits_merge": (
        "country_id int, locality string, section string, setting string, setting_no int,"
        " value string, station_id string, layer string, overrides bigint"
    ),
    "locality_rollup": (
        "parameter string, month date, scope string, country_id int, locality string,"
        " stations bigint, station_days bigint, mean_value double"
    ),
    "location_apply_patches": (
        "id bigint, status string, failed_patch_id bigint, attributes array<struct<key:string,"
        "value:string>>"
    ),
    "location_flags_flatten": "entry_id bigint, label_no int, label string",
    "location_merge_crawls": (
        "id bigint, name string, locality string, country_id int, latitude double,"
        " longitude double, tags array<string>, records bigint, last_crawl int"
    ),
    "location_merge_tag_modes": "id bigint, mode string, tags array<string>",
    "location_snapshot_diff": (
        "id bigint, op string, field string, old_value string, new_value string"
    ),
    "location_tag_sets": (
        "id bigint, lists int, tags_union array<string>, tags_intersect array<string>,"
        " tags_difference array<string>, tags_symmetric array<string>"
    ),
    "location_unicode_forms": (
        "entry_id bigint, name_nfc string, name_nfd string, name_nfkc string, name_nfkd string,"
        " wanted boolean, missed boolean"
    ),
    "location_unique_index": (
        "crawl int, attribute string, key_value string, records bigint, status string,"
        " entry_id bigint"
    ),
    "monthly_pollution_map": (
        "parameter string, month date, cell_y int, cell_x int, stations bigint, estimate double,"
        " nearest_km double"
    ),
    "neighbour_deviation": (
        "station_id string, day date, day_value double, neighbours int, neighbour_median double,"
        " ratio double"
    ),
    "next_day_forecast": (
        "station_id string, parameter string, day date, previous_value double, actual double,"
        " forecast double"
    ),
    "norm_exceedance_days": (
        "station_id string, parameter string, month date, norm_value double, days bigint,"
        " days_above bigint, worst_value double, worst_day date"
    ),
    "outlier_audit": (
        "station_id string, parameter string, readings bigint, kept bigint, too_low bigint,"
        " too_high bigint, nan_values bigint, null_values bigint, min_kept float, max_kept float"
    ),
    "ozone_8h_daily_max": "station_id string, day date, spans int, max_8h double, exceeded boolean",
    "page_backfill_ingest": (
        "station_id string, parameter string, measure_date timestamp, value float, unit string,"
        " page_id bigint"
    ),
    "page_json_query": (
        "page_id bigint, records int, parameters array<string>, flags array<string>,"
        " pm25_values array<double>, mass_instants array<string>"
    ),
    "period_durations": (
        "record_id bigint, milliseconds double, seconds double, hours double, days double"
    ),
    "pm25_from_pm10": (
        "station_id string, hour_start timestamp, pm10 double, pm25 double, estimate double"
    ),
    "pollutant_correlation": (
        "station_id string, parameter_a string, parameter_b string, hours bigint,"
        " correlation double"
    ),
    "reading_gaps": (
        "station_id string, parameter string, gap_start timestamp, gap_end timestamp,"
        " missing_hours bigint"
    ),
    "regional_smog_events": (
        "first_day date, first_station string, last_day date, stations bigint,"
        " station_days bigint, peak_value double"
    ),
    "report_sorted_export": (
        "row_no bigint, station_id string, parameter string, day_text string, name string,"
        " unit string, avg_value float"
    ),
    "report_station_parameter_grid": (
        "station_id string, parameter string, station_no bigint, parameter_no int, points bigint,"
        " plotted boolean"
    ),
    "robust_spikes": (
        "station_id string, parameter string, unit string, measure_date timestamp, value float,"
        " median_value double, mad double, score double"
    ),
    "rolling_24h_mean": (
        "station_id string, parameter string, unit string, measure_date timestamp,"
        " readings bigint, mean_24h double"
    ),
    "scheduled_cycle": (
        "station_id string, name string, day date, avg_value float, unit string,"
        " parameter string, norm_value double"
    ),
    "seasonal_trend_fit": (
        "station_id string, parameter string, unit string, days int, base_level double,"
        " trend_per_year double, amplitude double, rmse double"
    ),
    "sensor_inventory_merge": (
        "id bigint, parameter string, mode string, versions bigint, firmware string,"
        " first_day date, last_day date, latitude double, longitude double, flags array<string>,"
        " tags array<string>"
    ),
    "settings_merge": (
        "station_id string, pattern string, layers int, kind string, merged_list array<string>,"
        " merged_map array<struct<key:string,value:string>>, overrides int"
    ),
    "short_list_series": "station_id string, name string, day date, unit string, avg_value float",
    "sigma_clipped_means": (
        "station_id string, parameter string, unit string, readings bigint, kept bigint,"
        " rounds int, clipped_mean double, max_kept double"
    ),
    "station_csv_parse": "line_id bigint, fields array<string>, malformed boolean",
    "station_day_checksums": "station_id string, day date, readings bigint, checksum string",
    "station_discovery": "station_id string, name string",
    "station_history_read": (
        "request string, row_no bigint, station_id string, name string, value float, unit string,"
        " parameter string, measure_date timestamp"
    ),
    "station_id_sets": "operation string, station_id string",
    "station_list_parse": (
        "line_id bigint, list_name string, station_id string, name string, field_count int,"
        " well_formed boolean"
    ),
    "station_name_history": (
        "station_id string, period_no int, name string, valid_from timestamp, valid_to timestamp,"
        " names_so_far array<string>, trail string"
    ),
    "station_profile_clusters": "station_id string, profile array<double>, cluster int",
    "station_report": (
        "station_id string, name string, day date, avg_value float, unit string,"
        " parameter string, title string, label string, norm_value double, norm_label string"
    ),
    "stream_daily_average": (
        "station_id string, parameter string, unit string, day date, avg_value double,"
        " readings bigint"
    ),
    "stream_ingest": (
        "station_id string, name string, value float, unit string, parameter string,"
        " measure_date timestamp, record_id bigint"
    ),
    "stream_latest_state": (
        "station_id string, parameter string, record_id bigint, measure_date timestamp,"
        " value float, unit string, last_fetched_at timestamp"
    ),
    "stream_ozone_alerts": (
        "station_id string, span_start timestamp, span_end timestamp, records bigint,"
        " mean_value double"
    ),
    "stream_pm_pairs": (
        "pm25_record_id bigint, pm10_record_id bigint, station_id string, measure_date timestamp,"
        " pm25 double, pm10 double, implausible boolean"
    ),
    "stream_uptime_sessions": (
        "station_id string, first_fetch timestamp, last_fetch timestamp, records bigint"
    ),
    "stuck_sensor_runs": (
        "station_id string, parameter string, unit string, first_instant timestamp,"
        " last_instant timestamp, value float, readings bigint"
    ),
    "weekly_hour_profile": (
        "parameter string, unit string, weekday int, hour int, readings bigint, stations bigint,"
        " mean_value double, p50 double, p95 double"
    ),
    "worst_stations_monthly": (
        "parameter string, month date, place int, station_id string, monthly_mean double,"
        " days int"
    ),
    "year_over_year_change": (
        "station_id string, parameter string, unit string, month date, days int,"
        " monthly_mean double, previous_mean double, ratio double"
    ),
}
