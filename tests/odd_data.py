"""Small edge-case tables with nulls, ties, duplicates, malformed values and a skewed customer key.

All names and values are synthetic, and the invalid ones are intentional.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from starmart import schemas
from tests.frames import arrow_table

SCHEMAS = {
    "raw_sales": schemas.RAW_SALES,
    "dim_customers": schemas.CUSTOMERS,
    "dim_products": schemas.PRODUCTS,
    "fact_orders": schemas.ORDERS,
    "staged_customers": schemas.CUSTOMERS,
    "staged_products": schemas.PRODUCTS,
    "staged_orders": schemas.STAGED_ORDERS,
}

NAMES = ["Ana", "ana ", "Anna", "Hanna", "Hannah", "Bo", "B", "\U0001f642o"]
NAMES += ['Cy, "Jr" \\', " ", None]
REGIONS = ["North", "North", "South", "Élan", "", None]
PRODUCT_NAMES = [
    "Pen",
    "Pen",
    "pen",
    "Desk",
    "Lamp",
    "Mug",
    "\uff21 Rug",
    "\U0001f642 Toy",
    None,
]
CATEGORIES = ["Office", "Office", "office", "Home", None]

RAW_REGIONS = ["north", "  NORTH ", "\td'ARVEL-reach\n", "\xa0zone 9b\u3000"]
RAW_REGIONS += [" NA ", "NA", " ", None]
RAW_PRICES = [
    "10",
    "10.00",
    "1e1",
    " 2.5 ",
    ".00005",
    "0",
    "-3",
    "9e13",
    "1e30",
    "12f",
    "",
    None,
]
RAW_QUANTITIES = [
    "1",
    "2",
    "+2",
    "2.7",
    "-2.7",
    "0",
    "1e1",
    "9e17",
    "1e30",
    "inf",
    "n/a",
    None,
]
RAW_DATES = [
    "2025-02-29",
    "0000-01-01",
    "2024-3-4",
    "04/03/2024",
    "20240304",
    "2024",
    "",
    None,
]
RAW_DATES += ["2024-03-04 23:59:59", "2024-03-04 24:00:01", " 2024-03-04", "1999-12-31"]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_date() -> date:
        return date(2023, 1, 1) + timedelta(
            choice([0, 30, 150, 330, 400]) + rng.randrange(12)
        )

    def make_customer(key: int | None) -> tuple:
        return key, choice(NAMES), choice(REGIONS)

    def make_product(key: int | None) -> tuple:
        return (
            key,
            choice(PRODUCT_NAMES),
            choice(CATEGORIES),
            choice([10, 10, 12.5, 40, 0, -1, None]),
        )

    def make_order(key: int | None) -> tuple:
        return (
            key,
            choice(
                [1, rng.randrange(-2, 45), choice([rng.randrange(45)] * 9 + [None])]
            ),
            choice([*range(32), None]),
            choice([1, 1, 1, 2, 3, 0, -1, None]),
            choice([10, 10, 20, 12.5, 400, 0.0001, 0, -10, None]),
            choice([random_date()] * 15 + [None]),
        )

    def make_raw_sale(seq: int) -> tuple:
        order_id = rng.randrange(1, 250)
        dirty_ids = [
            f"00{order_id}",
            f" {order_id}.0 ",
            f"{order_id}.5",
            "TMP-1",
            "NULL",
            None,
        ]
        return (
            seq,
            datetime(2023, 9, 23, 20) + timedelta(minutes=15 * rng.randrange(120)),
            choice(["0", str(order_id), str(order_id), choice(dirty_ids)]),
            choice([random_date().isoformat()] * 4 + [choice(RAW_DATES)]),
            choice([*NAMES, "two\nlines", "None", ""]),
            choice(RAW_REGIONS),
            choice(PRODUCT_NAMES),
            choice(CATEGORIES),
            choice(RAW_PRICES),
            choice(RAW_QUANTITIES),
        )

    orders = [make_order(key) for key in rng.sample(range(-20, 800), 700)]
    staged = [
        (seq, *make_order(choice([*range(760, 840), None]))) for seq in range(120)
    ]
    staged += [(200, *make_order(None)), (201, *orders[0]), *staged[:10]]
    return {
        "raw_sales": [make_raw_sale(seq) for seq in rng.sample(range(-50, 5000), 600)],
        "dim_customers": [make_customer(key) for key in range(-1, 40)],
        "dim_products": [make_product(key) for key in range(30)],
        "fact_orders": orders,
        "staged_customers": [make_customer(key) for key in (1, 50, 51, 51, None, None)],
        "staged_products": [make_product(key) for key in (40, 41)],
        "staged_orders": rng.sample(staged, len(staged)),
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all tables to ``output_dir`` as Parquet; those not in ``rows_by_table`` are empty."""
    for name, schema in SCHEMAS.items():
        table = arrow_table(rows_by_table.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=200)
    return str(output_dir)
