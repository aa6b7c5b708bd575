"""Small synthetic input tables for tests, including deliberately invalid rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

import numpy as np

from tillmark.sources.schemas import MEASURES

CUTOFF = date(2011, 6, 9)
EARLIER_CUTOFF = date(2011, 3, 9)
COUNTRIES = ("United Kingdom", "France", "Éire")
STOCK_CODES = tuple(str(code) for code in range(10001, 10013))
N_STORE_CUSTOMERS = 150
N_PARTNER_CUSTOMERS = 1000

# Partner IDs need more than 32 bits.
FIRST_PARTNER_ID = 2**40


class Invoice(NamedTuple):
    """A test invoice. Each line is a (stock code, quantity, price) tuple."""

    customer_id: int | None
    time: str
    lines: Sequence[tuple[str, int, str]] = (("10001", 1, "10.00"),)
    kind: str = "SALE"


def _assign_invoice_numbers(invoices: Iterable[Invoice]) -> list[tuple[str, Invoice]]:
    prefixes = {"SALE": "", "CREDIT": "C", "ADJUSTMENT": "A"}
    return [
        (f"{prefixes[inv.kind]}{number}", inv)
        for number, inv in enumerate(invoices, 500001)
    ]


def build_store_tables(invoices: Sequence[Invoice]) -> dict[str, list[tuple]]:
    """Build the five relational tables. Invoice numbers start at 500001; customer IDs above 900 are orphan keys."""
    numbered = _assign_invoice_numbers(invoices)
    lines = [(number, *line) for number, invoice in numbered for line in invoice.lines]
    customer_ids = sorted(
        {
            inv.customer_id
            for inv in invoices
            if inv.customer_id and inv.customer_id <= 900
        }
    )
    return {
        "countries": list(enumerate(COUNTRIES, 1)),
        "products": [
            *((code, "Mug", "PRODUCT") for code in STOCK_CODES),
            ("POST", None, "POSTAGE"),
        ],
        "customers": [
            (customer_id, 1 + customer_id % len(COUNTRIES))
            for customer_id in customer_ids
        ],
        "invoices": [
            (no, inv.customer_id, 1, datetime.fromisoformat(inv.time), inv.kind)
            for no, inv in numbered
        ],
        "invoice_lines": [
            (i, no, code, qty, Decimal(price))
            for i, (no, code, qty, price) in enumerate(lines)
        ],
    }


def generate_invoices() -> list[Invoice]:
    """Generate two years of invoices with customer acquisition and churn. Customer 1 has over a third of them."""
    rng = np.random.default_rng(1)
    invoices = []
    for customer_id in range(1, N_STORE_CUSTOMERS + 1):
        day = rng.uniform(0, 540)
        mean_gap = rng.uniform(15, 120)
        repeat_probability = rng.uniform(0.6, 1)
        if customer_id == 1:
            day, mean_gap, repeat_probability = 0, 1.8, 1
        while day < 738:
            lines = [
                (str(code), int(rng.integers(1, 13)), f"{rng.uniform(0.5, 9):.2f}")
                for code in rng.choice(STOCK_CODES, rng.integers(1, 5))
            ]
            timestamp = (datetime(2009, 12, 1) + timedelta(days=day)).isoformat(
                timespec="minutes"
            )
            invoices.append(Invoice(customer_id, timestamp, lines))
            if rng.random() < 0.1:
                invoices.append(
                    Invoice(
                        customer_id,
                        timestamp,
                        [(lines[0][0], -lines[0][1], lines[0][2])],
                        "CREDIT",
                    )
                )
            day += (
                rng.exponential(mean_gap)
                if rng.random() < repeat_probability
                else math.inf
            )
    return [
        *invoices,
        Invoice(None, "2011-01-05 09:00"),
        Invoice(901, "2011-01-05 09:00"),
        Invoice(2, "2011-06-09 23:59", [("10001", 1, "2.50")] * 2),
        Invoice(3, "2011-06-10 00:00"),
        Invoice(4, "2011-12-10 00:00"),
        Invoice(5, "2010-06-10 00:00"),
        Invoice(6, "2011-08-01 12:00", []),
        Invoice(
            7,
            "2011-02-01 12:00",
            [("POST", 1, "4.00"), ("LOST", 1, "4.00"), ("10002", -1, "4.00")],
        ),
        Invoice(8, "2011-02-01 12:00", [("10002", 3, "0.00"), ("10003", 3, "-1.00")]),
        Invoice(9, "2011-02-01 12:00", [("LOST", 5, "900.00")], "CREDIT"),
        Invoice(800, "2011-02-01 12:00", [("10001", -1, "1.00")], "CREDIT"),
        Invoice(10, "2011-07-01 12:00", kind="ADJUSTMENT"),
    ]


def make_raw_line(**overrides: object) -> dict:
    """Build a raw export line from valid defaults and the given field overrides."""
    defaults = {
        "invoice": "700001",
        "stock_code": "10001",
        "description": "Mug",
        "quantity": 2,
        "price": 1.5,
    }
    return {
        **defaults,
        "invoice_date": datetime(2011, 5, 1, 10),
        "customer_id": 7.0,
        "country": "France",
        **overrides,
    }


EDGE_CASE_DESCRIPTIONS = (
    None,
    "",
    'A "big", red\nmug',
    "back\\slash\\",
    "Crème\r\nbrûlée",
    "null",
    "long note " * 400,
)

# Pairs of (first validation rule that fails, raw line).
INVALID_LINES = (
    ("invoice_number", make_raw_line(invoice=None)),
    ("invoice_number", make_raw_line(invoice="12345678")),
    ("invoice_number", make_raw_line(invoice=" 12345 ", quantity=0)),
    ("stock_code", make_raw_line(stock_code=" \t")),
    ("country", make_raw_line(country=None)),
    ("quantity", make_raw_line(quantity=0)),
    ("quantity", make_raw_line(quantity=None)),
    ("invoice_date", make_raw_line(invoice_date=datetime(2012, 1, 1))),
    ("invoice_date", make_raw_line(invoice_date=None)),
    ("price", make_raw_line(price=None)),
    ("price", make_raw_line(price=1e10)),
    ("price", make_raw_line(price=1e6, quantity=2**31 - 1)),
    ("customer_id", make_raw_line(customer_id=0.0)),
    ("customer_id", make_raw_line(customer_id=7.5)),
    ("customer_id", make_raw_line(customer_id=1e19)),
)


def raw_lines() -> list[dict]:
    """Return the raw export lines for ``generate_invoices``, followed by edge cases and invalid lines."""
    exported = [
        make_raw_line(
            invoice=number,
            stock_code=code,
            quantity=quantity,
            price=float(price),
            invoice_date=datetime.fromisoformat(invoice.time),
            customer_id=invoice.customer_id,
            country=COUNTRIES[(invoice.customer_id or 0) % len(COUNTRIES)],
        )
        for number, invoice in _assign_invoice_numbers(generate_invoices())
        for code, quantity, price in invoice.lines
    ]
    return [
        *exported,
        *(
            make_raw_line(stock_code=f"n{i}", description=text)
            for i, text in enumerate(EDGE_CASE_DESCRIPTIONS)
        ),
        make_raw_line(
            invoice="\tc700002 ",
            stock_code=" gift_10",
            quantity=-1,
            price=0.005,
            country=" france",
        ),
        make_raw_line(
            customer_id=6.0, country="Spain", invoice_date=datetime(2011, 4, 30)
        ),
        *(line for _, line in INVALID_LINES),
    ]


# Pairs of (expected parse status, CSV text).
DELIVERED_RECORDS = (
    (
        "header",
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country",
    ),
    ("ok", "500001,10001,Mug,3,2011-05-01 10:00:00,2.50,7.0,France"),
    ("ok", '800001, 10002 ,"A ""big"", red\nmug","-4","2011-09-25 02:30:00","1","",""'),
    ("ok", "800002,10002,,1,2011-05-01 10:00:00,1.005,,France"),
    ("ok", ",,,,,,,"),
    ("malformed", None),
    ("malformed", ""),
    ("malformed", "800003,10001,Mug,3,2011-05-01"),
    ("malformed", "800003,10001,Mug,3,2011-05-01 10:00:00,2.50,7.0,France,extra"),
    ("malformed", '800003,10001,"Mug,3,2011-05-01 10:00:00,2.50,7.0,France'),
    ("malformed", '800003,10001,7" plate,3,2011-05-01 10:00:00,2.50,7.0,France'),
    ("malformed", "800003,10001,Mug,2147483648,2011-05-01 10:00:00,2.50,7.0,France"),
    ("malformed", "800003,10001,Mug,3,2011-02-30 10:00:00,2.50,7.0,France"),
    ("malformed", "800003,10001,Mug,3,2011-05-01 10:00:00,1e3,7.0,France"),
)


def late_records() -> list[tuple]:
    return [
        (i, date(2011, 12, 1), text) for i, (_, text) in enumerate(DELIVERED_RECORDS)
    ]


def churn_scores() -> list[tuple]:
    """Generate scores with ties at band boundaries, nulls and duplicates. The 'flat' model has a constant score."""
    rng = np.random.default_rng(2)
    rows = []
    for customer_id in range(2, N_STORE_CUSTOMERS + 5):
        for cutoff in (EARLIER_CUTOFF, CUTOFF):
            rows.append(
                (
                    customer_id,
                    cutoff,
                    "final",
                    None if customer_id % 40 == 0 else round(rng.random(), 2),
                )
            )
            rows.append(
                (
                    customer_id,
                    cutoff,
                    "baseline",
                    float(rng.choice([0, 0.3, 0.5, 0.6, 1])),
                )
            )
        rows.append((customer_id, CUTOFF, "flat", 0.4))
    return rows + rows[:25]


def _to_decimal(value: float | None, places: int = 2) -> Decimal | None:
    return None if value is None else Decimal(f"{value:.{places}f}")


def _generate_feature_row(
    rng: np.random.Generator, customer_id: int, cutoff: date
) -> dict:
    orders = int(rng.geometric(0.25))
    recency = int(rng.integers(0, 365 if cutoff == CUTOFF else 200))
    span_days = int(rng.integers(5, 60)) * (orders - 1)
    spend = orders * rng.lognormal(5, 0.8)
    items = int(spend / rng.uniform(1, 4)) + 1
    return_rate = rng.exponential(0.4) * (rng.random() < 0.3)
    recent_share = rng.uniform(0.1, 1) * (recency < 90)
    country = str(rng.choice(COUNTRIES, p=[0.8, 0.19, 0.01]))
    return {
        "customer_id": customer_id,
        "cutoff_date": cutoff,
        "recency_days": recency,
        "frequency": orders,
        "monetary_total": _to_decimal(spend),
        "monetary_avg_order": _to_decimal(spend / orders),
        "tenure_days": recency + span_days,
        "active_days": orders,
        "avg_interpurchase_days": _to_decimal(
            span_days / (orders - 1) if orders > 1 else None
        ),
        "std_interpurchase_days": _to_decimal(
            rng.uniform(0, 30) if orders > 2 else None
        ),
        "purchase_rate_per_month": _to_decimal(
            30.44 * orders / max(recency + span_days, 1), 4
        ),
        "total_items": items,
        "avg_items_per_order": _to_decimal(items / orders),
        "distinct_products": int(rng.integers(1, 9 * orders)),
        "avg_unit_price": _to_decimal(spend / items, 4),
        "return_invoices": int(rng.integers(1, 4)) if return_rate else 0,
        "return_value": _to_decimal(return_rate * spend),
        "return_rate": _to_decimal(return_rate, 4),
        "orders_last_30d": int(recency < 30),
        "orders_last_90d": math.ceil(recent_share * orders),
        "spend_last_90d": _to_decimal(recent_share * spend),
        "spend_ratio_90d": _to_decimal(recent_share, 4),
        "country_name": country,
        "is_uk": country == COUNTRIES[0],
        "account_value": _to_decimal(
            spend * rng.uniform(0.2, 1) if customer_id % 31 else None
        ),
        "is_holdout": customer_id % 4 == 0,
    }


def generate_partner_tables() -> dict[str, list]:
    """Generate features, labels and campaign outcomes.

    Churn rises with recency, and the treatment only affects customers inactive for more than 180 days.
    """
    rng = np.random.default_rng(3)
    customer_ids = range(FIRST_PARTNER_ID, FIRST_PARTNER_ID + N_PARTNER_CUSTOMERS)
    features = [
        _generate_feature_row(rng, cid, cutoff)
        for cutoff in (CUTOFF, EARLIER_CUTOFF)
        for cid in customer_ids
    ]
    features[0].update(country_name="Atlantis", is_uk=False)
    features[1].update(
        recency_days=-3, frequency=0, monetary_total=Decimal(0), spend_ratio_90d=None
    )
    features[2].update(
        tenure_days=0, avg_interpurchase_days=Decimal(0), avg_unit_price=None
    )

    labels, outcomes = [], []
    for row in features[:N_PARTNER_CUSTOMERS]:
        churned = rng.logistic() < (row["recency_days"] - 200) / 60 - 0.2 * (
            row["frequency"] - 4
        )
        labels += [
            (row["customer_id"], CUTOFF, 183, 365, churned),
            (row["customer_id"], CUTOFF, 91, 365, True),
        ]
        treated = rng.random() < 0.5
        churned_after_campaign = rng.random() < (
            0.1 if treated and row["recency_days"] > 180 else 0.7
        )
        outcomes.append(
            (
                row["customer_id"],
                treated,
                churned_after_campaign if row["customer_id"] % 29 else None,
            )
        )
    return {
        "partner_features": features,
        "partner_labels": [
            *labels[:-6],
            (FIRST_PARTNER_ID - 1, CUTOFF, 183, 365, True),
        ],
        "campaign_outcomes": outcomes + outcomes[:10],
    }


def build_partner_tables(customer_overrides: Iterable[dict]) -> dict[str, list]:
    """Build features and labels from per-customer overrides.

    IDs start at 1. By default, customers are retained, belong to the training set and have every measure set to 1.
    """
    defaults = {
        **dict.fromkeys((*MEASURES, "account_value"), 1),
        "cutoff_date": CUTOFF,
        "country_name": "France",
    }
    defaults |= {"is_uk": False, "is_holdout": False, "is_churned": False}
    features = [
        {"customer_id": i, **defaults, **overrides}
        for i, overrides in enumerate(customer_overrides, 1)
    ]
    labels = [
        (row["customer_id"], row["cutoff_date"], 183, 365, row["is_churned"])
        for row in features
    ]
    return {"partner_features": features, "partner_labels": labels}


def build_all_tables() -> dict[str, list]:
    rng = np.random.default_rng(4)
    customer_ids = range(1, N_STORE_CUSTOMERS + 1)
    tables = {**build_store_tables(generate_invoices()), **generate_partner_tables()}
    tables["campaign_outcomes"] += [
        (cid, rng.random() < 0.5, rng.random() < 0.4) for cid in customer_ids
    ]
    segments = [
        (cid, ("Loyal", "loyal", "New", "New", None)[cid % 5])
        for cid in customer_ids[3:]
    ]
    extra_tables = {
        "late_records": late_records(),
        "churn_scores": churn_scores(),
        "crm_segments": segments,
    }
    return {**tables, **extra_tables, "raw_lines": raw_lines()}
