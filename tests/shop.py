"""Generate and write raw tables for tests. All names, addresses and records are synthetic."""

from __future__ import annotations

import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shopmart.sources.schemas import BATCH_COLUMN, SCHEMAS, get_schema_with_batch

START = datetime(2024, 1, 1)
BATCHED_TABLES = ["events", "orders", "order_items", "user_updates"]

# Defaults for columns the source system always populates, used when a test row omits them.
_COLUMN_DEFAULTS = {
    "events": {"sequence_number": 1, "session_id": "s", "created_at": START},
    "orders": {"user_id": 1, "created_at": START},
    "order_items": {"order_id": 1, "product_id": 1, "created_at": START},
    "inventory_items": {"product_id": 1, "created_at": START},
}


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def write(folder: Path, **tables: list[dict]) -> str:
    """Create all raw tables, leaving unspecified tables empty."""
    return write_raw_tables(folder, **{name: tables.get(name, []) for name in SCHEMAS})


def write_raw_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table. IDs default to the row number."""
    for name, rows in tables.items():
        schema = (
            get_schema_with_batch(name) if name in BATCHED_TABLES else SCHEMAS[name]
        )
        rows_with_defaults = [
            {
                "id": row_number,
                "line_id": row_number,
                BATCH_COLUMN: 1,
                **_COLUMN_DEFAULTS.get(name, {}),
                **row,
            }
            for row_number, row in enumerate(rows, start=1)
        ]
        path = Path(folder) / f"raw_{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(rows_with_defaults, to_arrow_schema(schema))
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(table, path / "_arriving")
        (path / "_arriving").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def get_batch_tables(
    tables: dict[str, list[dict]], batch_id: int
) -> dict[str, list[dict]]:
    """Return each table's rows for one batch. Batch 1 also includes the unbatched tables."""
    batch_tables = {
        name: [row for row in tables[name] if row[BATCH_COLUMN] == batch_id]
        for name in BATCHED_TABLES
    }
    return {**tables, **batch_tables} if batch_id == 1 else batch_tables


def split_batch(tables: dict[str, list[dict]]) -> list[dict[str, list[dict]]]:
    """Split a batch into two parts. Tables that are loaded only once go in the first."""
    table_names = [name for name in tables if name in (*BATCHED_TABLES, "event_feed")]
    first, second = (
        {name: tables[name][offset::2] for name in table_names} for offset in (0, 1)
    )
    return [{**tables, **first}, second]


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate a small four-batch dataset with deliberate key collisions and ties."""
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def skewed_key(max_key: int) -> int:
        """Return a random key, with a third of samples going to the hot key 1."""
        return 1 if rng.random() < 1 / 3 else rng.randint(2, max_key)

    def random_timestamp(batch_id: int | None = None) -> datetime:
        """Sample around midnight, a leap day, a DST change and year end; often late-arriving."""
        days = [(-40, 0, 58, 59), (68, 69, 150), (180, 181, 182), (300, 363, 364, 365)]
        day = pick(
            *(days[batch_id - 1] if batch_id and rng.random() < 0.7 else pick(*days))
        )
        minutes = pick(0, 30, 60, 61, 150, 1410, 1439)
        return timestamp_at(
            days=day, minutes=minutes, microseconds=pick(0, 0, 1, 900_000, 59_999_999)
        )

    def make_shipping_fields(created_at: datetime) -> dict:
        candidate_times = [
            created_at + timedelta(hours=hours) for hours in (-30, 1, 20, 50, 200)
        ]
        stage_times = {
            f"{name}_at": pick(None, *candidate_times)
            for name in ("shipped", "delivered", "returned")
        }
        status = pick(
            "Complete", "Shipped", "Cancelled", "Returned", "cancelled", "Lost ", None
        )
        return {"created_at": created_at, "status": status, **stage_times}

    def random_amount() -> float | None:
        return pick(None, 0.0, 9.99, 20.0, round(rng.uniform(-5, 300), 2))

    def make_user(user_id: int) -> dict:
        shared_emails = [
            "nobody@shop.example",
            "Nobody@shop.example",
            "no-at",
            "a@b@c",
            "x@",
            "",
            None,
        ]
        return {
            "id": user_id,
            "first_name": pick("Ann", ' "Jo", Jr. ', "两行\n名字", "", None),
            "email": pick(
                pick(*shared_emails), f"user{rng.randint(1, 60)}@mail.example"
            ),
            "country": pick("Avalon", "avalon", "Borduria", None),
            "traffic_source": pick("Search", "Email", "(unknown)", None),
            "created_at": pick(
                None,
                timestamp_at(days=-400),
                timestamp_at(days=-300),
                random_timestamp(),
            ),
        }

    def make_event() -> dict:
        batch_id = rng.randint(1, 4)
        session_id = skewed_key(90)
        user_id = session_id % 50 + 1
        return {
            "id": skewed_key(400) + 2**40,
            "user_id": pick(
                None,
                user_id,
                user_id,
                user_id,
                user_id if session_id > 20 else skewed_key(70),
            ),
            "sequence_number": rng.randint(1, 6),
            "session_id": f"session-{session_id}",
            "created_at": random_timestamp(batch_id),
            "postal_code": pick("00123", None),
            "browser": pick("Fox", "Ünder", "\U0001f98a", "￮", None),
            "traffic_source": pick("Search", "Email", "", None, None),
            "uri": pick(
                *(None, "", "/", "/cart", "/Product/1", "/product/abc", "/product/١٢"),
                *(
                    "/product/007",
                    "/product/" + "9" * 25,
                    f"/product/{skewed_key(25)}?ref=1",
                ),
                *(f"/product/{skewed_key(25)}", "/department//category/c/brand/b"),
                f"/department/{pick('men', 'women')}/category/hats/brand/{pick('a/b', 'é?q', '')}",
            ),
            "event_type": pick(
                *("home", "department", "product", "product", "cart", "purchase"),
                pick("cancel", "Product", "purchase ", None),
            ),
            BATCH_COLUMN: batch_id,
        }

    def make_order() -> dict:
        batch_id = rng.randint(1, 4)
        return {
            "order_id": pick(None, skewed_key(70), *[rng.randint(1, 70)] * 3),
            "user_id": skewed_key(75),
            "gender": pick("F", "M", None),
            "num_of_item": pick(None, 0, 1, 2, 3),
            BATCH_COLUMN: batch_id,
            **make_shipping_fields(random_timestamp(batch_id)),
        }

    def make_order_item() -> dict:
        return {
            "order_id": skewed_key(80),
            "product_id": skewed_key(28),
            "inventory_item_id": pick(None, *[skewed_key(170)] * 5),
            "sale_price": random_amount(),
            BATCH_COLUMN: rng.randint(1, 4),
            **make_shipping_fields(random_timestamp()),
        }

    def make_inventory_item() -> dict:
        return {
            "product_id": skewed_key(28),
            "created_at": pick(
                timestamp_at(days=-3000),
                random_timestamp(),
                random_timestamp(),
                random_timestamp(),
            ),
            "sold_at": pick(None, random_timestamp()),
            "cost": random_amount(),
            "product_name": pick("Cap, blue", "two\r\nlines", "back\\slash", None),
            "product_distribution_center_id": pick(1, 1, 2, 3, 99, None),
        }

    def make_product() -> dict:
        return {
            "cost": random_amount(),
            "retail_price": random_amount(),
            "category": pick("Hats", "Hats ", "Coats", None),
            "brand": pick("Acme", "acme", "A/B", None),
            "department": pick("Men", "Women", None),
            "distribution_center_id": pick(1, 2, 99, None),
        }

    def make_feed_line() -> dict:
        event_time = pick(
            random_timestamp(), timestamp_at(days=400, hours=rng.randint(0, 3))
        )
        fields = [
            pick(*[str(skewed_key(9))] * 9, "", "1.5"),
            pick("", *[str(skewed_key(99))] * 6, "guest"),
            pick(*["1"] * 9, str(2**31)),
            pick(*["fed"] * 9, '""'),
            pick(
                *[f"{event_time}{pick('', '+09', '-05:30')}"] * 9, "2024-02-30 00:00:00"
            ),
            *["", pick('"Port, ""Old"""', " padded "), "", "007", "", "", "/", "home"],
        ]
        return {
            "csv_line": pick(*[",".join(fields)] * 9, ",".join(fields[1:]), "", None)
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        duplicates = rng.choices(rows, k=len(rows) // 8)
        return rows + [
            {**row, BATCH_COLUMN: pick(row.get(BATCH_COLUMN), 4)} for row in duplicates
        ]

    return {
        "users": [make_user(user_id) for user_id in rng.sample(range(1, 70), 50)],
        "user_updates": [
            {**make_user(user_id), BATCH_COLUMN: batch_id}
            for batch_id in (2, 3, 4)
            for user_id in rng.sample(range(1, 80), 20)
        ],
        "events": add_duplicates([make_event() for _ in range(500)]),
        "orders": add_duplicates([make_order() for _ in range(110)]),
        "order_items": [
            {"id": item_id, **make_order_item()} for item_id in range(1, 220)
        ],
        "inventory_items": [make_inventory_item() for _ in range(150)],
        "products": [make_product() for _ in range(24)],
        "distribution_centers": [
            {"name": "North"},
            {"name": None},
            {"name": "East"},
            {},
        ],
        "event_feed": add_duplicates([make_feed_line() for _ in range(120)]),
    }
