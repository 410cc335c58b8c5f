"""Shop tables for the tests. All names, addresses and orders are synthetic."""

import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.schemas import SCHEMAS

# Too large to represent exactly as a double.
HUGE_ID = 2**62 + 1

# Covers the epoch, a year boundary, a leap day and a DST gap in the test session's time zone.
_TIMESTAMPS = (
    "1969-12-31T23:00",
    "2023-12-31T23:00",
    "2024-01-30",
    "2024-02-29",
    "2024-03-10T01:30",
    "2024-10-01",
)


def to_arrow_table(table: str, rows: Sequence[tuple]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_shop_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write every shop table to ``folder`` as Parquet. Tables not given are written empty."""
    folder.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def stored_rows(data_dir: str, table: str) -> list[tuple]:
    rows = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=SCHEMAS[table].names
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small, low-cardinality tables with many nulls, ties, duplicates, orphan keys and boundary values."""
    rng = random.Random(seed)

    def sample_rows(
        count: int, *columns: Sequence | Callable[[], object]
    ) -> list[tuple]:
        def sample_value(column: Sequence | Callable[[], object]) -> object:
            if rng.random() < 0.08:
                return None
            return column() if callable(column) else rng.choice(column)

        rows = [tuple(map(sample_value, columns)) for _ in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    def sample_timestamp() -> datetime:
        minutes = rng.choice([0, 0, 1, 5, 10, 30, 60, 90, 150])
        microseconds = rng.choice([0, 0, 0, 1, -1])
        return datetime.fromisoformat(rng.choice(_TIMESTAMPS)) + timedelta(
            minutes=minutes, microseconds=microseconds
        )

    customer_ids = [1, 1, 1, 1, *range(-2, 22), HUGE_ID]
    order_ids = [7] * 20 + [*range(90), HUGE_ID]
    product_ids = [1] * 6 + [2] * 3 + [*range(-1, 12), HUGE_ID]
    first_names = ["Ana", "ANA ", "ana", "Anna", "Bo", "", " ", "Zoë", "ザミ"]
    last_names = ["Ito", "ito", " Ito\t", "Lee", "NA", "\U0001f381", "～"]
    addresses = [
        "1 Oak St",
        "1  oak\nst",
        '2 "Elm", Rd',
        "3\\Fir\\",
        "a\r\nb",
        "\r",
        "",
        "#4",
        '"',
    ]
    statuses = ["FINISHED"] * 7 + ["finished", "FINISHED ", "", "RETURNED", "CANCELLED"]
    prices = [
        Decimal(text) for text in ("0.00", "0.01", "2.50", "2.50", "19.99", "999.99")
    ]
    product_names = ["pen", "Pen", "ink, (blue)", "", "\U0001f381", "\uff5e"]
    amounts = [1, 1, 2, 3, 0, -1, -3, 10**6]
    coupon_ids = [1, 2, 5, 10, 11, 0, 99, None]
    updates = [
        (update_id, *row)
        for update_id, row in enumerate(
            sample_rows(
                70,
                range(60, 110),
                customer_ids,
                statuses,
                sample_timestamp,
                sample_timestamp,
            )
        )
    ]
    return {
        "customers": sample_rows(
            40,
            customer_ids[3:-4],
            first_names,
            last_names,
            ["F", "f", "M"],
            addresses,
            ["00101", "101", "9"],
        ),
        "login_attempts": sample_rows(
            900,
            range(400),
            customer_ids[:16],
            [True, False, False, False],
            sample_timestamp,
        ),
        "shop_orders": sample_rows(
            110, order_ids[18:], customer_ids, statuses, sample_timestamp
        ),
        "order_items": sample_rows(
            600,
            order_ids + [*range(90, 100)],
            range(1, 5),
            product_ids,
            amounts,
            coupon_ids,
        ),
        "products": sample_rows(
            16, product_ids[7:], product_names, prices, range(5), range(5)
        ),
        "product_categories": sample_rows(
            7, range(4), ["Art", "art", "Writing", "Décor"]
        ),
        "suppliers": sample_rows(7, range(4), ["S1", "S2"], ["ID", "id", " SG"]),
        "coupons": [(0, 5), (1, 33), (2, None), (10, 100), (11, 50)],
        "order_updates": updates + updates[:10],
    }
