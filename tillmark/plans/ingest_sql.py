"""DuckDB SQL equivalents of the ingestion plans."""

from tillmark.functions.codes import SERVICE_CODES


def _strip_whitespace(column: str) -> str:
    whitespace = r"[\s\x{0B}\x{85}\p{Z}]+"
    return f"regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g')"


def accepted_lines_ctes(source: str = "raw_lines", extra_columns: str = "") -> str:
    """Return CTEs that clean and validate raw lines: ``screened`` has all rows, ``accepted`` only the valid ones."""
    return f"""
cleaned as (
    select upper({_strip_whitespace("invoice")}) as invoice_no,
           case invoice_no[1] when 'C' then 'CREDIT' when 'A' then 'ADJUSTMENT' else 'SALE' end as invoice_type,
           upper({_strip_whitespace("stock_code")}) as stock_code, {_strip_whitespace("description")} as description,
           quantity, invoice_date as invoice_ts, try_cast(price::varchar as decimal(12, 2)) as unit_price,
           try_cast(quantity * unit_price::decimal(26, 2) as decimal(16, 2)) as line_revenue,
           customer_id, {_strip_whitespace("country")} as country_name {extra_columns}
    from {source}
),
screened as (
    select *, case when coalesce(length(invoice_no), 0) not in (6, 7) then 'invoice_number'
                   when coalesce(stock_code, '') = '' then 'stock_code'
                   when coalesce(country_name, '') = '' then 'country'
                   when coalesce(quantity, 0) = 0 then 'quantity'
                   when coalesce(year(invoice_ts), 0) not between 2009 and 2011 then 'invoice_date'
                   when line_revenue is null then 'price'
                   when customer_id <= 0 or customer_id != floor(customer_id) or customer_id >= 2 ** 63
                       then 'customer_id' end as reject_reason
    from cleaned
),
accepted as (
    select * exclude (reject_reason) replace (try_cast(customer_id as bigint) as customer_id)
    from screened where reject_reason is null
)"""


_ITEM_TYPES = " ".join(
    f"when stock_code in {list(codes)} then '{item_type}'"
    for item_type, codes in SERVICE_CODES.items()
)

SHOP_TABLES = f"""{accepted_lines_ctes()},
shop_countries as (
    select row_number() over (order by country_name) as country_id, country_name
    from (select distinct country_name from accepted)
),
shop_products as (
    select stock_code, description,
           case {_ITEM_TYPES} when stock_code like 'GIFT%' then 'VOUCHER' else 'PRODUCT' end as item_type
    from accepted group by stock_code, description
    qualify row_number() over (partition by stock_code order by description is null, count(*) desc, description) = 1
),
shop_customers as (
    select customer_id, country_id as primary_country_id, country_name
    from accepted join shop_countries using (country_name) where customer_id is not null
    group by customer_id, country_id, country_name
    qualify row_number() over (partition by customer_id order by count(*) desc, country_name) = 1
),
shop_invoices as (
    select invoice_no, min(customer_id) as customer_id, min(country_id) as country_id,
           min(invoice_ts) as invoice_ts, invoice_type
    from accepted join shop_countries using (country_name) group by invoice_no, invoice_type
)"""

NORMALISE_RAW_LINES = f"with {accepted_lines_ctes()} select * from accepted"

REJECTED_LINE_REPORT = f"""
with {accepted_lines_ctes()}
select reject_reason, count(*) as n_rows from screened where reject_reason is not null group by all"""

BUILD_COUNTRIES = f"with {SHOP_TABLES} select * from shop_countries"
BUILD_PRODUCTS = f"with {SHOP_TABLES} select * from shop_products"
BUILD_CUSTOMERS = f"with {SHOP_TABLES} select * from shop_customers"
BUILD_INVOICES = f"with {SHOP_TABLES} select * from shop_invoices"

RELATIONAL_LOAD = f"""
with {SHOP_TABLES}
select 'countries' as table_name, count(*) as n_rows from shop_countries
union all select 'customers', count(*) from shop_customers
union all select 'products', count(*) from shop_products
union all select 'invoices', count(*) from shop_invoices
union all select 'invoice_lines', count(*) from accepted
union all select 'rejected_lines', count(reject_reason) from screened"""

_DEPENDENCY_CHECKS = {
    "invoice_customer": "count(distinct customer_id) as n from accepted group by invoice_no",
    "invoice_country": "count(distinct country_name) as n from accepted group by invoice_no",
    "invoice_time": "count(distinct invoice_ts) as n from accepted group by invoice_no",
    "customer_country": "count(distinct country_name) as n from accepted where customer_id > 0 group by customer_id",
    "code_description": "count(distinct description) as n from accepted group by stock_code",
    "invoice_code_lines": "count(*) as n from accepted group by invoice_no, stock_code",
}

SOURCE_KEY_AUDIT = f"with {accepted_lines_ctes()}" + " union all ".join(f"""
    select '{name}' as dependency, count(*) as n_keys, count(*) filter (n > 1) as n_conflicts,
           coalesce(max(n), 0) as max_variants
    from (select {count_sql})""" for name, count_sql in _DEPENDENCY_CHECKS.items())

_CSV_RECORD_PATTERN = ",".join([r'("(?:[^"]|"")*"|[^",\r\n]*)'] * 8)

_PARSED = rf"""
split as (
    select *, regexp_full_match(csv_text, '{_CSV_RECORD_PATTERN}') as is_record,
           [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            for field in [{", ".join(f"regexp_extract(csv_text, '^{_CSV_RECORD_PATTERN}$', {n})" for n in range(1, 9))}]] as f
    from late_records
),
judged as (
    select *, case when starts_with(csv_text, 'Invoice,StockCode,') then 'header'
                   when is_record
                    and (f[4] is null or regexp_full_match(f[4], '-?[0-9]+') and try_cast(f[4] as int) is not null)
                    and (f[5] is null or strftime(try_cast(f[5] as timestamp), '%Y-%m-%d %H:%M:%S') = f[5])
                    and (f[6] is null or regexp_full_match(f[6], '-?[0-9]+(\.[0-9]+)?'))
                    and (f[7] is null or regexp_full_match(f[7], '-?[0-9]+(\.[0-9]+)?')) then 'ok'
                   else 'malformed' end as status
    from split
),
parsed as (
    select record_id, file_date, status, f[1] as invoice, f[2] as stock_code, f[3] as description,
           f[4]::int as quantity, f[5]::timestamp as invoice_date, f[6]::double as price,
           f[7]::double as customer_id, f[8] as country
    from (select * replace (if(status = 'ok', f, null) as f) from judged)
)"""

CSV_TYPED_INGEST = f"with {_PARSED} select * from parsed"

LATE_INVOICE_MERGE = f"""
with {_PARSED}, {accepted_lines_ctes("parsed", ", file_date")},
delivered as (select * from accepted qualify file_date = max(file_date) over (partition by invoice_no))
select invoice_no, min(customer_id) as customer_id, min(invoice_ts) as invoice_ts, invoice_type,
       if(invoice_no in (select invoice_no from invoices), 'replaced', 'inserted') as merge_action,
       count(*) as n_lines, sum(line_revenue)::decimal(18, 2) as revenue
from delivered group by invoice_no, invoice_type
union all
select invoice_no, customer_id, invoice_ts, invoice_type, 'kept', count(line_id),
       coalesce(sum(quantity * unit_price::decimal(26, 2)), 0)::decimal(18, 2)
from invoices left join invoice_lines using (invoice_no) anti join delivered using (invoice_no) group by all"""
