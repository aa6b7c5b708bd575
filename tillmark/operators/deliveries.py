"""Parse daily CSV deliveries of new and corrected invoices and build the change sets to upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    regexp_extract_all,
    when,
)

from tillmark.functions.codes import invoice_type
from tillmark.functions.exact import MONEY
from tillmark.operators.normalise import clean_valid_lines, rejected_lines
from tillmark.operators.ordering import with_rank
from tillmark.operators.reshape import broadcast_if_small
from tillmark.sources.schemas import RAW_COLUMNS, RAW_TYPES

HEADER_PREFIX = "Invoice,StockCode,"

# Spark's CSV reader accepts stray quotes and loosely formatted numbers, so records are validated against
# RFC 4180 with a regex instead. Possessive quantifiers keep matching linear in the record length.
_TEXT_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_VALUE_PATTERNS = {
    "int": r"-?[0-9]++",
    "double": r"-?[0-9]++(?:\.[0-9]++)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def _field_pattern(dtype: str) -> str:
    pattern = _VALUE_PATTERNS.get(dtype)
    return (
        f'(?:"(?:{pattern})?"|(?:{pattern})?)'
        if pattern
        else f"(?:{_TEXT_FIELD_PATTERN})"
    )


_RECORD_PATTERN = (
    r"\A" + ",".join(_field_pattern(dtype) for dtype in RAW_TYPES.values()) + r"\z"
)


def _cast_field_sql(field: str, dtype: str) -> str:
    """Return SQL that unquotes and casts a well-formed field. Empty and out-of-range values become null."""
    if dtype != "string":
        return f"""try_cast(replace({field}, '"') as {dtype})"""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if({field} in ('', '""'), null, if(startswith({field}, '"'), {unquoted}, {field}))"""


def parse_records(records: DataFrame) -> DataFrame:
    """Add a ``status`` (ok, header or malformed) and the eight typed fields, which are null unless the status is ok."""
    text = col("csv_text")
    fields = regexp_extract_all(
        concat(text, lit(",")), lit(rf"\G({_TEXT_FIELD_PATTERN}),"), 1
    )
    typed = (
        records.withColumn("fields", when(text.rlike(_RECORD_PATTERN), fields))
        .selectExpr(
            *records.columns,
            *(
                f"get(fields, {i}) as {name}_field"
                for i, name in enumerate(RAW_COLUMNS)
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{_cast_field_sql(f'{name}_field', dtype)} as {name}"
                for name, dtype in RAW_TYPES.items()
            ),
        )
    )
    # The patterns do not catch quantities that overflow 32 bits or invalid calendar dates.
    range_checks = [
        f"""({name} is not null or {name}_field in ('', '""'))"""
        for name in ("quantity", "invoice_date")
    ]
    status = when(text.startswith(HEADER_PREFIX), "header").when(
        expr(" and ".join(range_checks)), "ok"
    )
    return typed.withColumn("status", status.otherwise("malformed")).selectExpr(
        *records.columns,
        "status",
        *(f"if(status = 'ok', {name}, null) as {name}" for name in RAW_COLUMNS),
    )


def quarantined_records(parsed: DataFrame) -> DataFrame:
    """Return records that are malformed or fail validation, with their raw text and reject reason."""
    columns = ("record_id", "file_date", "csv_text")
    malformed = parsed.where("status = 'malformed'").selectExpr(
        *columns, "status as reject_reason"
    )
    return malformed.unionByName(
        rejected_lines(parsed.where("status = 'ok'")).select(*columns, "reject_reason")
    )


def get_latest_delivered_lines(parsed: DataFrame) -> DataFrame:
    """Return each invoice's valid lines from the latest file date that has any, since invoices are resent in full."""
    lines = clean_valid_lines(
        parsed.where("status = 'ok'").select("record_id", "file_date", *RAW_COLUMNS)
    )
    latest_dates = lines.groupBy("invoice_no").agg(
        F.max("file_date").alias("file_date")
    )
    return lines.join(latest_dates, ["invoice_no", "file_date"], "left_semi")


def with_delivered_countries(
    countries: DataFrame, customers: DataFrame, delivered_lines: DataFrame
) -> DataFrame:
    """Append new countries from the delivered lines to the countries table.

    Existing ids are unchanged, and new ids never collide with a customer's orphaned foreign key.
    """
    new_countries = (
        delivered_lines.select("country_name")
        .distinct()
        .join(countries, "country_name", "left_anti")
    )
    used_ids = countries.select("country_id").union(
        customers.select("primary_country_id")
    )
    max_id = used_ids.agg(F.max("country_id")).first()[0] or 0
    ranked = with_rank(new_countries, [], ["country_name"], "place")
    return countries.unionByName(
        ranked.select((col("place") + max_id).alias("country_id"), "country_name")
    )


def build_header_changes(
    delivered_lines: DataFrame, target: DataFrame, countries: DataFrame
) -> DataFrame:
    """Build the invoice headers to upsert, skipping invoices already corrected by a later delivery.

    Upserted headers carry ``merge_action`` and ``delivered_on``; other headers in the target have neither. An
    invoice inserted by an earlier merge stays marked as inserted, which makes the merge idempotent.
    """
    if "merge_action" not in target.columns:
        target = target.selectExpr(
            "*", "string(null) as merge_action", "date(null) as delivered_on"
        )
    existing = target.selectExpr(
        "invoice_no",
        "coalesce(merge_action, 'replaced') as action",
        "delivered_on as last_day",
    )
    return (
        delivered_lines.groupBy("invoice_no")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("customer_id", "invoice_ts", "country_name")
            ),
            F.max("file_date").alias("delivered_on"),
        )
        .join(existing, "invoice_no", "left")
        .where("last_day is null or last_day <= delivered_on")
        .join(broadcast_if_small(countries), "country_name")
        .withColumn("invoice_type", invoice_type(col("invoice_no")))
        .withColumn("merge_action", coalesce("action", lit("inserted")))
        .select(target.columns)
    )


def build_line_changes(
    delivered_lines: DataFrame, headers: DataFrame, target: DataFrame
) -> DataFrame:
    """Return the lines of the changed invoices, with negative ids to avoid collisions with existing line ids."""
    changed_lines = delivered_lines.join(headers, "invoice_no", "left_semi")
    return changed_lines.withColumn("line_id", bitwise_not("record_id")).select(
        target.columns
    )


def with_line_totals(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each invoice's ``n_lines`` and signed ``revenue``. Both are 0 for invoices with no lines."""
    totals = lines.groupBy("invoice_no").agg(
        count("*").alias("n_lines"),
        F.sum(col("quantity") * col("unit_price")).alias("revenue"),
    )
    return invoices.join(totals, "invoice_no", "left").withColumns(
        {
            "n_lines": coalesce("n_lines", lit(0)),
            "revenue": coalesce("revenue", lit(0)).cast(MONEY),
        }
    )
