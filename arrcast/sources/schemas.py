"""Declared schemas and keys of the source and settings tables."""

SCHEMAS = {
    "customers": """
        company_id string, customer_id bigint, customer_name string, segment string, region string,
        industry string, crm_health_input int, created_date date, loaded_at timestamp""",
    "products": """
        company_id string, product_id string, product_family string, is_recurring boolean,
        default_term_months int, loaded_at timestamp""",
    "subscription_line_items": """
        company_id string, contract_id string, customer_id bigint, product_id string,
        contract_start_date date, contract_end_date date, billing_frequency string, quantity int,
        unit_price double, discount_pct double, status string, loaded_at timestamp""",
    "opportunity_snapshots": """
        company_id string, snapshot_date date, opportunity_id string, customer_id bigint, segment string,
        stage string, amount double, expected_close_date date, opportunity_type string, loaded_at timestamp""",
    "usage_monthly": """
        company_id string, month date, customer_id bigint, feature_key string, usage_count double,
        active_users int, loaded_at timestamp""",
    "usage_events": """
        event_id bigint, company_id string, customer_id bigint, user_id bigint, feature_key string,
        event_ts timestamp, event_count int""",
    "payments_monthly": """
        company_id string, month date, customer_id bigint, amount_collected double, amount_invoiced double,
        currency string, loaded_at timestamp""",
    "segment_config": """
        company_id string, segment string, segment_group string, renewal_baseline_p double,
        renewal_upside_add double, renewal_downside_sub double, expansion_growing_uplift_pct double,
        expansion_flat_uplift_pct double, expansion_declining_uplift_pct double""",
    "stage_probability_config": """
        company_id string, segment string, stage string, p_base double, p_upside double, p_downside double""",
    "slippage_config": """
        company_id string, segment_group string, stage string, slippage_months int""",
    "health_weights_config": """
        company_id string, segment_group string, weight_crm double, weight_usage double, weight_trend double,
        default_crm_if_null double""",
    "scenario_config": """
        scenario string, renewal_adjustment double, expansion_adjustment double,
        stage_probability_adjustment double, description string""",
}

# Primary keys of the source tables that every warehouse is built from. A key may be redelivered with
# corrected values; `loaded_at` distinguishes the versions.
SOURCE_KEYS = {
    "customers": ["company_id", "customer_id"],
    "products": ["company_id", "product_id"],
    "subscription_line_items": [
        "company_id",
        "contract_id",
        "customer_id",
        "product_id",
    ],
    "opportunity_snapshots": ["company_id", "snapshot_date", "opportunity_id"],
    "usage_monthly": ["company_id", "month", "customer_id", "feature_key"],
}

# Key of the entity (customer, product or deal) that each source's rows belong to.
SOURCE_ENTITY_KEYS = {
    "customers": ["company_id", "customer_id"],
    "products": ["company_id", "product_id"],
    "subscription_line_items": ["company_id", "customer_id"],
    "opportunity_snapshots": ["company_id", "opportunity_id"],
    "usage_monthly": ["company_id", "customer_id"],
}

SETTINGS_KEYS = {
    "segment_config": ["company_id", "segment"],
    "stage_probability_config": ["company_id", "segment", "stage"],
    "slippage_config": ["company_id", "segment_group", "stage"],
    "health_weights_config": ["company_id", "segment_group"],
    "scenario_config": ["scenario"],
}

REQUIRED_TABLES = (*SOURCE_KEYS, *SETTINGS_KEYS)
