"""Normalise valid invoice lines into five relational tables.

Lines occasionally conflict on a product's description, a customer's country or an invoice's timestamp.
Each table resolves conflicts with a deterministic rule that does not depend on row order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tillmark.errors import DataError
from tillmark.functions.codes import invoice_type, item_type
from tillmark.operators.guards import find_duplicate_keys
from tillmark.operators.ordering import with_rank
from tillmark.operators.reshape import (
    aggregate_to_rows,
    broadcast_if_small,
    union_by_name,
)
from tillmark.runtime import materialise

PRIMARY_KEYS = {
    "countries": "country_id",
    "customers": "customer_id",
    "products": "stock_code",
    "invoices": "invoice_no",
    "invoice_lines": "line_id",
}

# Integer ids are cheaper to group by than table names.
_TABLE_NUMBERS = {name: number for number, name in enumerate(PRIMARY_KEYS)}

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("customers", "primary_country_id", "countries"),
    ("invoices", "country_id", "countries"),
    ("invoices", "customer_id", "customers"),
    ("invoice_lines", "invoice_no", "invoices"),
    ("invoice_lines", "stock_code", "products"),
)


def _mode_per_key(line_counts: DataFrame, key: str, value: str) -> DataFrame:
    """Return each key's non-null value with the most ``n_lines``, or null if none. Ties go to the smallest value."""
    candidate = when(
        col(value).isNotNull(), struct((-col("n_lines")).alias("rarity"), value)
    )
    return line_counts.groupBy(key).agg(F.min(candidate)[value].alias(value))


def aggregate_invoice_headers(lines: DataFrame) -> DataFrame:
    """Aggregate lines to about one row per invoice, as input for the countries, customers and invoices tables."""
    return lines.groupBy("invoice_no", "customer_id", "country_name").agg(
        F.min("invoice_ts").alias("invoice_ts"), F.count("*").alias("n_lines")
    )


def customer_country_counts(lines: DataFrame) -> DataFrame:
    """Count lines per customer and country, as input for the countries and customers tables only."""
    return lines.groupBy("customer_id", "country_name").agg(
        F.count("*").alias("n_lines")
    )


def countries(frame: DataFrame) -> DataFrame:
    """Assign each distinct ``country_name`` a 1-based id in code point order."""
    names = frame.select("country_name").distinct()
    return with_rank(names, [], ["country_name"], "country_id").select(
        "country_id", "country_name"
    )


def products(lines: DataFrame) -> DataFrame:
    """Return each stock code with its most frequent description and its item type."""
    description_counts = lines.groupBy("stock_code", "description").agg(
        F.count("*").alias("n_lines")
    )
    return _mode_per_key(description_counts, "stock_code", "description").withColumn(
        "item_type", item_type(col("stock_code"))
    )


def customers(line_counts: DataFrame, country_ids: DataFrame) -> DataFrame:
    """Return each non-null customer id with its most frequent country by line count."""
    country_counts = (
        line_counts.where("customer_id is not null")
        .groupBy("customer_id", "country_name")
        .agg(F.sum("n_lines").alias("n_lines"))
    )
    return (
        _mode_per_key(country_counts, "customer_id", "country_name")
        .join(country_ids, "country_name")
        .selectExpr("customer_id", "country_id as primary_country_id", "country_name")
    )


def invoices(frame: DataFrame, country_ids: DataFrame) -> DataFrame:
    """Return one header per invoice, with the earliest timestamp and smallest customer and country ids on its lines."""
    return (
        frame.join(country_ids, "country_name")
        .groupBy("invoice_no")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("customer_id", "country_id", "invoice_ts")
            )
        )
        .withColumn("invoice_type", invoice_type(col("invoice_no")))
    )


def invoice_lines(lines: DataFrame) -> DataFrame:
    """Return every line with a surrogate key, ``line_id``, since an invoice may list the same product twice."""
    line_id = (monotonically_increasing_id() + 1).alias("line_id")
    return lines.select(
        line_id, "invoice_no", "stock_code", "quantity", "unit_price", "line_revenue"
    )


def build_relational_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Build all five tables, keyed by table name."""
    headers = materialise(aggregate_invoice_headers(lines))
    country_ids = countries(headers)
    country_lookup = broadcast_if_small(country_ids)
    return {
        "countries": country_ids,
        "customers": customers(headers, country_lookup),
        "products": products(lines),
        "invoices": invoices(headers, country_lookup),
        "invoice_lines": invoice_lines(lines),
    }


def _has_duplicate_serials(id_column: str) -> Column:
    """Check for duplicates in a bucket of 64 consecutive ids, using a bitmask to reduce shuffle size."""
    return expr(
        f"count({id_column}) > bit_count(bit_or(shiftleft(1L, int({id_column} & 63))))"
    )


def _extract_key_references(table_name: str, table: DataFrame) -> DataFrame:
    """Unpivot a table's primary and foreign keys into ``code`` or ``number`` values, tagged with the owning table.

    Line ids are grouped into buckets of 64, with the bucket as ``number`` and the id itself as ``serial``.
    """
    keys = [
        (PRIMARY_KEYS[table_name], table_name),
        *(
            (column, parent)
            for child, column, parent in FOREIGN_KEYS
            if child == table_name
        ),
    ]
    stack_rows = []
    for column, owner in keys:
        if column == "line_id":
            key_sql = f"string(null), shiftright(bigint({column}), 6), bigint({column})"
        elif dict(table.dtypes)[column] == "string":
            key_sql = f"{column}, bigint(null), bigint(null)"
        else:
            key_sql = f"string(null), bigint({column}), bigint(null)"
        stack_rows.append(f"{_TABLE_NUMBERS[owner]}, {key_sql}")
    stack_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) as (owner, code, number, serial)"
    return table.selectExpr(f"{_TABLE_NUMBERS[table_name]} as found_in", stack_sql)


def _collect_key_stats(tables: Mapping[str, DataFrame]) -> dict[str, Row]:
    """Collect one row of statistics for each table whose keys appear in the data, scanning every table once.

    Each row has the table's ``n_rows``, a ``serials_repeat`` flag for duplicate line ids, and one flag named after
    each child table that is true if the child references a key missing from this table.
    """
    child_conditions = {
        child: col("found_in") == _TABLE_NUMBERS[child] for child, _, _ in FOREIGN_KEYS
    }
    is_orphan = expr("(code is not null or number is not null) and n_rows = 0")
    key_stats = (
        union_by_name(
            _extract_key_references(name, tables[name]) for name in PRIMARY_KEYS
        )
        .groupBy("owner", "number", "code")
        .agg(
            expr("count_if(found_in = owner) as n_rows"),
            _has_duplicate_serials("serial").alias("serials_repeat"),
            *(
                bool_or(is_child).alias(child)
                for child, is_child in child_conditions.items()
            ),
        )
        .groupBy("owner")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            bool_or("serials_repeat").alias("serials_repeat"),
            *(
                bool_or(col(child) & is_orphan).alias(child)
                for child in child_conditions
            ),
        )
    )
    return {list(PRIMARY_KEYS)[row.owner]: row for row in key_stats.collect()}


def require_integrity(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Raise ``DataError`` on duplicate primary keys or orphaned foreign keys, else return each table's row count."""
    key_stats = _collect_key_stats(tables)
    duplicates = union_by_name(
        find_duplicate_keys(tables[name], [key]).select(
            lit(f"{name}.{key} repeats").alias("problem")
        )
        for name, key in PRIMARY_KEYS.items()
        if key != "line_id"
    )
    violations = [row.problem for row in duplicates.distinct().collect()]
    violations += [
        f"{name}.{PRIMARY_KEYS[name]} repeats"
        for name, row in key_stats.items()
        if row.serials_repeat
    ]
    for name, column, parent in FOREIGN_KEYS:
        if parent in key_stats and key_stats[parent][name]:
            violations.append(f"{name}.{column} is not in {parent}")
    if violations:
        raise DataError("; ".join(sorted(violations)))
    return {
        name: key_stats[name].n_rows if name in key_stats else 0
        for name in PRIMARY_KEYS
    }


def _count_key_conflicts(
    frame: DataFrame, key: Sequence[str], count_exprs: Mapping[str, Column]
) -> DataFrame:
    """Summarise each per-key count as the number of keys, the number with a count above 1, and the maximum count."""
    counts_per_key = (
        frame.dropna(subset=key)
        .groupBy(*key)
        .agg(*(count.alias(name) for name, count in count_exprs.items()))
    )
    summaries = [
        {
            "dependency": lit(name),
            "n_keys": F.count("*"),
            "n_conflicts": expr(f"count_if({name} > 1)"),
            "max_variants": expr(f"coalesce(max({name}), 0)"),
        }
        for name in count_exprs
    ]
    return aggregate_to_rows(counts_per_key, summaries)


def audit_keys(lines: DataFrame) -> DataFrame:
    """Count violations of the schema's functional dependencies, and duplicate stock codes within an invoice."""
    headers = materialise(
        lines.select(
            "invoice_no", "customer_id", "country_name", "invoice_ts"
        ).distinct()
    )
    invoice_count_exprs = {
        "invoice_customer": count_distinct("customer_id"),
        "invoice_country": count_distinct("country_name"),
        "invoice_time": count_distinct("invoice_ts"),
    }
    return union_by_name(
        [
            _count_key_conflicts(headers, ["invoice_no"], invoice_count_exprs),
            _count_key_conflicts(
                headers,
                ["customer_id"],
                {"customer_country": count_distinct("country_name")},
            ),
            _count_key_conflicts(
                lines,
                ["stock_code"],
                {"code_description": count_distinct("description")},
            ),
            _count_key_conflicts(
                lines,
                ["invoice_no", "stock_code"],
                {"invoice_code_lines": F.count("*")},
            ),
        ]
    )
