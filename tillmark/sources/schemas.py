"""Explicit schemas for all input tables. Schema inference is never used."""

# Numeric point-in-time features, in column order, with the data types that partner shops deliver.
MEASURE_TYPES = {
    "recency_days": "int",
    "frequency": "int",
    "monetary_total": "decimal(16,2)",
    "monetary_avg_order": "decimal(14,2)",
    "tenure_days": "int",
    "active_days": "int",
    "avg_interpurchase_days": "decimal(10,2)",
    "std_interpurchase_days": "decimal(10,2)",
    "purchase_rate_per_month": "decimal(10,4)",
    "total_items": "int",
    "avg_items_per_order": "decimal(12,2)",
    "distinct_products": "int",
    "avg_unit_price": "decimal(12,4)",
    "return_invoices": "int",
    "return_value": "decimal(16,2)",
    "return_rate": "decimal(8,4)",
    "orders_last_30d": "int",
    "orders_last_90d": "int",
    "spend_last_90d": "decimal(16,2)",
    "spend_ratio_90d": "decimal(10,4)",
}
MEASURES = tuple(MEASURE_TYPES)

# Fields of the point-of-sale export, in CSV column order.
RAW_TYPES = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "timestamp_ntz",
    "price": "double",
    "customer_id": "double",
    "country": "string",
}
RAW_COLUMNS = tuple(RAW_TYPES)


def _to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


SCHEMAS = {
    "raw_lines": _to_ddl(RAW_TYPES),
    "countries": "country_id bigint, country_name string",
    "products": "stock_code string, description string, item_type string",
    "customers": "customer_id bigint, primary_country_id bigint",
    "invoices": (
        "invoice_no string, customer_id bigint, country_id bigint, invoice_ts timestamp_ntz, invoice_type string"
    ),
    "invoice_lines": "line_id bigint, invoice_no string, stock_code string, quantity int, unit_price decimal(12,2)",
    "late_records": "record_id bigint, file_date date, csv_text string",
    "churn_scores": "customer_id bigint, cutoff_date date, model_name string, score double",
    "crm_segments": "customer_id bigint, segment_name string",
    "partner_features": (
        f"customer_id bigint, cutoff_date date, {_to_ddl(MEASURE_TYPES)}, "
        "country_name string, is_uk boolean, account_value decimal(16,2), is_holdout boolean"
    ),
    "partner_labels": (
        "customer_id bigint, cutoff_date date, horizon_days int, eligibility_lookback_days int, is_churned boolean"
    ),
    "campaign_outcomes": "customer_id bigint, treatment boolean, observed_churn boolean",
}
