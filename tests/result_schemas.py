"""Expected output schema of each query, as a DDL string. Downstream consumers rely on these."""

RESULT_SCHEMAS = {
    "abtest_significance": """
        metric string, test_count bigint, control_count bigint, test_mean double,
        control_mean double, standard_error double, welch_t double
    """,
    "abtest_summary": """
        abtest string, total_listings bigint, average_price double, average_listing_days double
    """,
    "approx_column_cardinality": """
        column_name string, null_count bigint, blank_count bigint, max_length int,
        approx_distinct bigint
    """,
    "approx_peer_percentiles": """
        brand string, model string, registration_year int, peer_group_size bigint,
        approx_p25 decimal(18,2), approx_median decimal(18,2), approx_p75 decimal(18,2)
    """,
    "approx_weekly_market": """
        week_start date, brand string, sighting_count bigint, approx_adverts bigint,
        approx_median_price decimal(18,2)
    """,
    "benchmark_coverage": "listings_without_percentile_benchmark bigint",
    "brand_market_share": "brand string, total_listings bigint, listing_share_percent double",
    "clean_listings": """
        listing_id bigint, date_crawled timestamp_ntz, date_created timestamp_ntz,
        last_seen timestamp_ntz, name string, seller string, offer_type string, price decimal(18,2),
        abtest string, vehicle_type string, registration_year int, registration_month int,
        gearbox string, power_ps int, model string, brand string, kilometer int, fuel_type string,
        damage_status string, postal_code int, latitude double, longitude double, vehicle_age int,
        listing_days int, mileage_band string, mileage_band_sort int, power_band string,
        inventory_speed_segment string, inventory_risk_segment string
    """,
    "clean_validation": """
        clean_total_rows bigint, min_price decimal(18,2), max_price decimal(18,2), avg_price double,
        min_registration_year int, max_registration_year int, min_power_ps int, max_power_ps int,
        min_vehicle_age int, max_vehicle_age int, min_listing_days int, max_listing_days int,
        avg_listing_days double
    """,
    "csv_load_audit": """
        file_id bigint, total_lines bigint, skipped_lines bigint, malformed_lines bigint,
        loaded_rows bigint, clean_rows bigint, missing_columns int
    """,
    "csv_snapshot_transfer": """
        datecrawled string, datecreated string, lastseen string, name string, seller string,
        offertype string, price string, abtest string, vehicletype string,
        yearofregistration string, monthofregistration string, gearbox string, powerps string,
        model string, brand string, kilometer string, fueltype string, notrepaireddamage string,
        postalcode string, lattitude string, longitude string
    """,
    "daily_active_stock": """
        brand string, stock_date date, new_listings bigint, ended_listings bigint,
        active_listings bigint, average_active_price double
    """,
    "damage_penalty": """
        no_damage_avg_price double, damaged_avg_price double, damage_penalty_percent double
    """,
    "dashboard_measure_cube": """
        totalled_mask int, brand string, fuel_type string, gearbox string, mileage_band string,
        total_listings bigint, average_price double, median_price double,
        average_listing_days double, underpriced_count bigint, slow_moving_count bigint
    """,
    "date_issue_counts": """
        total_rows bigint, invalid_date_created_count bigint, invalid_last_seen_count bigint,
        negative_duration_count bigint, any_date_issue_count bigint
    """,
    "fair_price_model": "listing_id bigint, price decimal(18,2), predicted_price double",
    "fallback_benchmarks": """
        listing_id bigint, price decimal(18,2), benchmark_level string, benchmark_size bigint,
        benchmark_p25 decimal(18,2), benchmark_median decimal(18,2),
        discount_to_median_percent double
    """,
    "fastest_models": """
        brand string, model string, total_listings bigint, average_listing_days double,
        average_price double, average_mileage double
    """,
    "flagged_lookup_table": """
        listing_id bigint, underpriced_flag string, brand string, model string,
        registration_year int, price decimal(18,2), model_price_median decimal(18,2),
        listing_days int
    """,
    "gearbox_premium": """
        automatic_avg_price double, manual_avg_price double, gearbox_premium_percent double
    """,
    "geographic_activity": """
        lat_cell int, lon_cell int, total_listings bigint, average_price double
    """,
    "invalid_power_count": "total_rows bigint, invalid_power_count bigint",
    "invalid_price_count": "total_rows bigint, invalid_price_count bigint",
    "invalid_year_count": "total_rows bigint, invalid_registration_year_count bigint",
    "inventory_risk_mix": """
        inventory_risk_segment string, total_listings bigint, listing_share_percent double,
        average_price double, average_listing_days double
    """,
    "inventory_speed_mix": """
        inventory_speed_segment string, total_listings bigint, listing_share_percent double,
        average_price double, average_listing_days double
    """,
    "label_translations": """
        attribute string, raw_value string, label string, passed_through boolean, total_rows bigint
    """,
    "latest_row_per_advert": """
        listing_id bigint, brand string, model string, registration_year int, price decimal(18,2),
        last_seen timestamp_ntz, listing_days int, row_count bigint
    """,
    "liquidity_by_price_position": """
        price_position string, total_listings bigint, average_listing_days double,
        median_listing_days double, slow_moving_share_percent double
    """,
    "liquidity_by_vehicle_type": """
        vehicle_type string, total_listings bigint, average_listing_days double,
        slow_moving_count bigint, slow_moving_share_percent double
    """,
    "listing_price_history": """
        ad_id bigint, price_version int, price decimal(18,2), valid_from timestamp_ntz,
        valid_to timestamp_ntz, sighting_count bigint, price_change decimal(18,2)
    """,
    "listing_segments": """
        mileage_band string, mileage_band_sort int, power_band string,
        inventory_speed_segment string, inventory_risk_segment string, total_listings bigint,
        average_price double
    """,
    "listing_survival_curve": """
        brand string, listing_days int, at_risk bigint, ended bigint, censored bigint,
        survival double
    """,
    "load_listing_csv": """
        file_id bigint, datecrawled string, datecreated string, lastseen string, name string,
        seller string, offertype string, price string, abtest string, vehicletype string,
        yearofregistration string, monthofregistration string, gearbox string, powerps string,
        model string, brand string, kilometer string, fueltype string, notrepaireddamage string,
        postalcode string, lattitude string, longitude string
    """,
    "local_peer_prices": """
        listing_id bigint, price decimal(18,2), local_peers bigint, local_average_price double,
        cheaper_local_peers bigint
    """,
    "location_quality": """
        listing_id bigint, location_status string, map_latitude double, map_longitude double
    """,
    "market_hotspots": """
        lat_cell int, lon_cell int, cell_count bigint, total_listings bigint, average_price double
    """,
    "market_overview": """
        total_listings bigint, average_price double, average_mileage double,
        average_vehicle_age double, average_listing_days double
    """,
    "market_segment_clusters": """
        listing_id bigint, price decimal(18,2), vehicle_age int, power_ps int,
        mileage_band_sort int, segment_id int
    """,
    "median_price": "median_price double",
    "missing_categories": """
        total_rows bigint, missing_brand bigint, missing_model bigint, missing_vehicle_type bigint,
        missing_gearbox bigint, missing_fuel_type bigint, missing_damage_status bigint
    """,
    "missing_model_inference": """
        listing_id bigint, brand string, model string, inferred_model string
    """,
    "model_age_price_effects": """
        brand string, model string, vehicle_age int, total_listings bigint, fitted_price double
    """,
    "model_buying_scorecard": """
        brand string, model string, total_listings bigint, median_price double,
        average_listing_days double, fast_moving_share_percent double,
        high_risk_share_percent double, underpriced_count bigint, total_gap_to_median decimal(38,2)
    """,
    "model_depreciation_curves": """
        brand string, model string, vehicle_age int, peer_group_size bigint,
        model_price_median decimal(18,2), retained_percent double, previous_age int,
        yearly_drop double
    """,
    "model_level_opportunities": """
        listing_id bigint, brand string, model string, registration_year int, vehicle_age int,
        kilometer int, mileage_band string, mileage_band_sort int, gearbox string, fuel_type string,
        damage_status string, power_ps int, power_band string, price decimal(18,2),
        model_price_p25 decimal(18,2), model_price_median decimal(18,2),
        model_price_p75 decimal(18,2), peer_group_size bigint, listing_days int,
        inventory_speed_segment string, inventory_risk_segment string, underpriced_flag string,
        discount_to_median_percent double, brand_model_key string
    """,
    "nearest_comparables": """
        listing_id bigint, comparable_rank int, price decimal(18,2), comparable_id bigint,
        comparable_price decimal(18,2), kilometer_gap bigint
    """,
    "opportunity_backtest": """
        listing_id bigint, price decimal(18,2), earlier_peers bigint, earlier_p25 decimal(18,2),
        flagged_at_creation boolean, flagged_in_hindsight boolean
    """,
    "opportunity_by_flag": """
        underpriced_flag string, total_listings bigint, average_price double,
        average_listing_days double
    """,
    "opportunity_list_changes": """
        listing_id bigint, previous_listing_id bigint, price decimal(18,2),
        model_price_p25 decimal(18,2), previous_p25 decimal(18,2), underpriced_flag string,
        flag_change string
    """,
    "opportunity_rule_sensitivity": """
        price_percentile int, min_year int, kilometer_limit int, min_peers int,
        underpriced_count bigint, underpriced_share_percent double
    """,
    "opportunity_shortlist": """
        brand string, shortlist_rank int, listing_id bigint, model string, registration_year int,
        kilometer int, price decimal(18,2), model_price_median decimal(18,2),
        peer_group_size bigint, discount_to_median_percent double
    """,
    "opportunity_totals": """
        total_clean_rows bigint, underpriced_count bigint, average_price double,
        average_listing_days double
    """,
    "peer_adjusted_premiums": """
        brand string, comparison string, peer_groups bigint, compared_listings bigint,
        adjusted_percent double
    """,
    "peer_definition_comparison": """
        registration_year int, flagged_both bigint, flagged_year_aware_only bigint,
        flagged_model_level_only bigint, flagged_neither bigint
    """,
    "peer_lookup_table": """
        listing_id bigint, brand string, model string, registration_year int, price decimal(18,2),
        kilometer int, listing_days int, damage_status string, peer_group_size bigint
    """,
    "peer_price_percentiles": """
        brand string, model string, registration_year int, model_price_p25 decimal(18,2),
        model_price_median decimal(18,2), model_price_p75 decimal(18,2), peer_group_size bigint
    """,
    "peer_price_position": """
        listing_id bigint, price decimal(18,2), peer_group_size bigint, cheaper_peers bigint,
        price_rank_percent double, price_outlier string
    """,
    "price_by_age": "vehicle_age int, total_listings bigint, average_price double",
    "price_by_fuel_type": "fuel_type string, total_listings bigint, average_price double",
    "price_by_mileage_band": """
        mileage_band string, mileage_band_sort int, total_listings bigint, average_price double
    """,
    "price_by_power_band": """
        power_band string, total_listings bigint, listing_share_percent double, average_price double
    """,
    "price_driver_correlations": """
        driver string, pair_count bigint, pearson double, spearman double
    """,
    "price_driver_regression": """
        term string, coefficient double, total_listings bigint, r_squared double
    """,
    "price_variance_by_attribute": "attribute string, level_count bigint, explained_percent double",
    "pricing_matrix": """
        brand string, model string, total_listings bigint, price_under_50k double,
        price_50k_100k double, price_100k_150k double, price_150k_plus double
    """,
    "pricing_star_schema": """
        dimension string, member_key string, brand string, model string, sort_order int,
        fact_rows bigint, underpriced_count bigint
    """,
    "procurement_opportunities": """
        listing_id bigint, brand string, model string, registration_year int, vehicle_age int,
        kilometer int, mileage_band string, mileage_band_sort int, gearbox string, fuel_type string,
        damage_status string, power_ps int, power_band string, price decimal(18,2),
        model_price_p25 decimal(18,2), model_price_median decimal(18,2),
        model_price_p75 decimal(18,2), peer_group_size bigint, listing_days int,
        inventory_speed_segment string, inventory_risk_segment string, underpriced_flag string,
        discount_to_median_percent double, brand_model_key string
    """,
    "publish_market_catalog": """
        run_no int, table_name string, total_rows bigint, price_checksum decimal(38,2)
    """,
    "purge_superseded_outputs": """
        table_name string, live_rows bigint, stored_rows bigint, distinct_brands bigint
    """,
    "raw_profile": """
        total_rows bigint, distinct_listing_names bigint, min_price bigint, max_price bigint,
        avg_price double, min_registration_year int, max_registration_year int,
        min_kilometer bigint, max_kilometer bigint, avg_kilometer double, min_power_ps bigint,
        max_power_ps bigint, avg_power_ps double
    """,
    "rebuild_market_tables": """
        table_name string, total_rows bigint, distinct_keys bigint, listings_covered bigint,
        price_checksum decimal(38,2), underpriced_count bigint
    """,
    "refresh_peer_benchmarks": """
        brand string, model string, registration_year int, model_price_p25 decimal(18,2),
        model_price_median decimal(18,2), model_price_p75 decimal(18,2), peer_group_size bigint,
        previous_median decimal(18,2), added_adverts bigint
    """,
    "regional_price_levels": """
        region_name string, total_listings bigint, underpriced_count bigint, median_price double,
        price_index double
    """,
    "rejected_listings": """
        datecrawled string, datecreated string, lastseen string, name string, seller string,
        offertype string, price string, abtest string, vehicletype string,
        yearofregistration string, monthofregistration string, gearbox string, powerps string,
        model string, brand string, kilometer string, fueltype string, notrepaireddamage string,
        postalcode string, lattitude string, longitude string, reject_reasons string
    """,
    "rejection_overlap": """
        bad_price boolean, bad_year boolean, bad_power boolean, bad_dates boolean,
        total_rows bigint, row_share_percent double
    """,
    "relisted_vehicle_groups": """
        listing_id bigint, listing_days int, vehicle_id bigint, vehicle_listings bigint,
        days_on_market int
    """,
    "slow_mover_model": "listing_id bigint, is_slow boolean, slow_probability double",
    "slowest_models": """
        brand string, model string, total_listings bigint, average_listing_days double,
        average_price double, average_mileage double
    """,
    "stream_clean_listings": """
        date_crawled timestamp_ntz, date_created timestamp_ntz, last_seen timestamp_ntz,
        name string, seller string, offer_type string, price decimal(18,2), abtest string,
        vehicle_type string, registration_year int, registration_month int, gearbox string,
        power_ps int, model string, brand string, kilometer int, fuel_type string,
        damage_status string, postal_code int, latitude double, longitude double, vehicle_age int,
        listing_days int, mileage_band string, mileage_band_sort int, power_band string,
        inventory_speed_segment string, inventory_risk_segment string
    """,
    "stream_daily_supply": """
        seen_date date, brand string, sighting_count bigint, advert_count bigint,
        min_price decimal(18,2), average_price double
    """,
    "stream_listing_spells": """
        ad_id bigint, spell_start timestamp_ntz, spell_end timestamp_ntz, sighting_count bigint,
        first_price decimal(18,2), last_price decimal(18,2)
    """,
    "stream_opportunity_alerts": """
        ad_id bigint, brand string, model string, registration_year int, price decimal(18,2),
        model_price_p25 decimal(18,2), model_price_median decimal(18,2),
        discount_to_median_percent double
    """,
    "stream_quality_monitor": """
        hour_start timestamp_ntz, total_rows bigint, missing_ad_count bigint,
        invalid_price_count bigint, invalid_registration_year_count bigint,
        invalid_power_count bigint, date_issue_count bigint, rejected_count bigint
    """,
    "stream_slow_mover_watchlist": """
        ad_id bigint, brand string, model string, listing_days int, inventory_risk_segment string,
        first_price decimal(18,2), current_price decimal(18,2), price_cuts bigint,
        reduction_percent double
    """,
    "title_word_premiums": """
        word string, total_listings bigint, underpriced_count bigint, price_index double,
        average_listing_days double
    """,
    "top_brands": """
        brand string, total_listings bigint, average_price double, average_listing_days double
    """,
    "top_models": """
        brand string, model string, total_listings bigint, average_price double,
        average_listing_days double
    """,
    "trimmed_peer_prices": """
        brand string, model string, registration_year int, trim_rounds int, kept_count bigint,
        removed_count bigint, min_kept_price decimal(18,2), max_kept_price decimal(18,2),
        average_kept_price double
    """,
    "typed_listings": """
        date_crawled timestamp_ntz, date_created timestamp_ntz, last_seen timestamp_ntz,
        name string, seller string, offer_type string, price decimal(18,2), abtest string,
        vehicle_type string, registration_year int, registration_month int, gearbox_raw string,
        power_ps int, model string, brand string, kilometer int, fuel_type_raw string,
        damage_status_raw string, postal_code int, latitude double, longitude double
    """,
    "underpriced_share": """
        total_clean_rows bigint, underpriced_count bigint, underpriced_share_percent double
    """,
    "unique_key_violations": """
        date_crawled timestamp_ntz, name string, price decimal(18,2), registration_year int,
        postal_code int, row_count bigint, distinct_rows bigint
    """,
    "upsert_current_listings": """
        ad_id bigint, sighting_id bigint, first_seen timestamp_ntz, last_seen timestamp_ntz,
        brand string, model string, registration_year int, price decimal(18,2), kilometer int,
        damage_status string, listing_days int, inventory_speed_segment string,
        inventory_risk_segment string
    """,
}
