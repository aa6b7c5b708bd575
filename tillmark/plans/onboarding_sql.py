"""DuckDB SQL equivalent of the onboarding plan: the snapshot query over tables built from the raw export."""

from tillmark.plans.ingest_sql import SHOP_TABLES
from tillmark.plans.snapshots_sql import snapshot_ctes

RAW_TO_FEATURE_EXPORT = f"""
with {SHOP_TABLES},
countries as (select * from shop_countries),
customers as (select * from shop_customers),
products as (select * from shop_products),
invoices as (select * from shop_invoices),
invoice_lines as (select invoice_no, stock_code, quantity, unit_price from accepted),
{snapshot_ctes()}
select * from snapshots"""
