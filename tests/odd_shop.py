"""Random synthetic shop data covering the edge cases that the schemas allow.

Low-cardinality values and coarse timestamps make ties and exact boundaries common. The data is
skewed, with a third of the events belonging to one user, and the date range includes a daylight
saving time transition in New York.
"""

import json
import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from cartwake import schemas
from tests.shop import to_json_line

_START = datetime(2026, 3, 1)
_DAYS = 20
_USERS = ["", " padded ", "Ünï", 'a,"b"\nc', *[f"u{n}" for n in range(16)]]
_PRODUCTS = ["", *[f"p{n}" for n in range(11)]]
_PRICES = [
    *map(
        Decimal, ["0.50", "1.00", "50.00", "50.01", "100.00", "0.00", "-5.00", "33.33"]
    )
]
_TYPES = [*schemas.ACTIVITY_TYPES, *["cart-add"] * 4, "checkout", "Cart-Add"]
_STATUSES = [*["success"] * 5, "failed", "failed", "abandoned", "Success"]


def _random_event(rng: random.Random) -> dict:
    user = "hot" if rng.random() < 1 / 3 else rng.choice(_USERS)
    day = rng.choice([6, 7, 7, 8, rng.randrange(_DAYS), rng.randrange(_DAYS)])
    minutes = 10 * rng.choice([rng.randrange(-6, 20), 15])
    event_ts = _START + timedelta(
        day, minutes=minutes, microseconds=rng.choice([0, 0, 0, 1, 60e6])
    )
    batch_date = (_START + timedelta(day + rng.choice([0, 0, 0, 0, 1, 3]))).date()
    fields = {
        "event_ts": event_ts,
        "user_id": user,
        "session_id": rng.choice(
            [user, user, f"{user}/{day}", f"{user}/{day}", "shared"]
        ),
        "activity_type": rng.choice(_TYPES),
        "status": rng.choice(_STATUSES),
        "login_method": rng.choice(["email", None, None, None, None, "sms"]),
        "logout_reason": None,
        "failure_reason": rng.choice(
            ["out_of_stock", "out_of_stock", None, 'two\n"lines"']
        ),
        "product_id": "p0" if rng.random() < 1 / 3 else rng.choice(_PRODUCTS),
        "product_name": rng.choice(["Desk Lamp", "crème  brûlée", "x" * 300]),
        "category": rng.choice([*schemas.CATEGORIES[:3], ""]),
        "quantity": rng.choice([0, 1, 1, 2, 5, -1, 999]),
        "cart_price": rng.choice(_PRICES),
        "order_id": f"o{rng.randrange(150)}",
        "cart_total_amount": rng.choice(_PRICES),
        "item_count": rng.randrange(3),
        "payment_method": rng.choice(schemas.PAYMENT_METHODS),
    }
    return {
        "batch_date": batch_date,
        "source_file": f"raw/{batch_date:%Y%m%d}/{rng.choice(['a', 'b c', 'late/a'])}.json",
        **_with_nulls(rng, fields),
    }


def _random_customer(rng: random.Random) -> dict:
    fields = {
        "user_id": rng.choice([*_USERS[:-2], *["u0"] * 8, "hot", "hot", "idle"]),
        "name": "Test Person",
        "user_email": rng.choice(
            ["", "none", " A@Example.com", f"{rng.randrange(25)}@example.com"]
        ),
        "phone_number": rng.choice(
            ["000-0000", "n/a", f"(555) 01{rng.randrange(30):02}"]
        ),
        "address": rng.choice(["1 Test Road\nTestville", ""]),
        "device_type": rng.choice([*schemas.DEVICE_TYPES, "Fridge"]),
        "region": rng.choice([*schemas.REGIONS, "EU "]),
        "ip_address": "192.0.2.1",
    }
    landed_at = _START + timedelta(rng.choice([0, 6, 7, 7, 15]), minutes=150)
    source_file = f"prod/{rng.choice(['a', 'b', 'old/c'])}.json"
    return {
        "source_file": source_file,
        "landed_at": landed_at,
        **_with_nulls(rng, fields),
    }


def _with_nulls(rng: random.Random, fields: dict) -> dict:
    return {
        name: None if rng.random() < 0.04 else value for name, value in fields.items()
    }


def _with_duplicates(
    rng: random.Random, rows: list[dict], *metadata_columns: str
) -> list[dict]:
    """Return ``rows`` shuffled with duplicates, which may take another row's ``metadata_columns``."""
    originals = rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 20)
    metadata_rows = [rng.choice([row, rng.choice(rows)]) for row in originals]
    duplicates = [
        row | {name: metadata_row[name] for name in metadata_columns}
        for row, metadata_row in zip(originals, metadata_rows, strict=True)
    ]
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def _make_receipts(rng: random.Random, events: list[dict]) -> list[dict]:
    row_counts = Counter(row["source_file"] for row in events)
    return [
        {
            "batch_id": "0",
            "sent_at": _START + timedelta(rng.randrange(_DAYS), microseconds=5),
            "status_code": rng.choice([200, 200, 200, 500]),
            "cart_log_path": path,
            "active_log_count": rng.choice(
                [row_counts[path], row_counts[path], 3, None]
            ),
            "customer_master_path": rng.choice(["prod/a.json", "prod/lost.json", None]),
            "master_count": rng.choice([0, 7, None]),
        }
        for path in rng.choices([*row_counts, "raw/lost.json", None], k=90)
    ]


def _make_archived_lines(rng: random.Random, events: list[dict]) -> list[dict]:
    events_in_range = [
        row for row in events if 6 <= (row["batch_date"] - _START.date()).days <= 10
    ]
    lines = [(row["source_file"], to_json_line(row)) for row in events_in_range]
    # Deliberately include malformed lines and invalid file paths.
    malformed = ["", "  ", "[1]", "null", '{"user_id": "u']
    malformed += ['{"quantity": "few"}', '{"timestamp": "?"}']
    lines += [("raw/20260309/a.json", text) for text in malformed]
    lines += [
        (path, lines[0][1])
        for path in ("raw/20260231/a.json", "raw/a.json", "b/a.json")
    ]
    line_numbers = Counter()
    arrival_times = {
        path: _START + timedelta(hours=rng.randrange(99)) for path, _ in lines
    }
    rows = []
    for path, text in lines:
        line_numbers[path] += 1
        metadata = {
            "source_file": path,
            "line_no": line_numbers[path],
            "landed_at": arrival_times[path],
        }
        rows.append(metadata | {"line_text": text})
    return rng.sample(rows, len(rows))


def _make_archived_files(customers: list[dict]) -> list[dict]:
    # Deliberately include malformed files and invalid file paths.
    texts = {
        "prod/": None,
        "prod/blank.json": " \n",
        "prod/empty.json": "[]",
        "prod/cut.json": '[{"user_id": "u1"}, {"user_',
        "prod/object.json": '{"user_id": "u1"}',
        "prod/mixed.json": '[{"user_id": "u1"}, 7]',
        "staging/a.json": '[{"user_id": "u1"}]',
    }
    for path in sorted({row["source_file"] for row in customers}):
        records = [row for row in customers if row["source_file"] == path]
        fields = [
            {name: row[name] for name in schemas.CUSTOMER_FIELDS} for row in records
        ]
        texts[path] = json.dumps(fields, indent=2)
    return [
        {"source_file": p, "landed_at": _START, "file_text": t}
        for p, t in texts.items()
    ]


def tables(seed: int, event_count: int = 1500) -> dict[str, list[dict]]:
    """Generate rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    events = [_random_event(rng) for _ in range(event_count)]
    events = _with_duplicates(rng, events, "batch_date", "source_file")
    customers = _with_duplicates(
        rng, [_random_customer(rng) for _ in range(60)], "landed_at"
    )
    names = ["desk LAMP", " élan  2-in-1 o'neil ", "", None]
    prices = [*map(Decimal, ["45", "45.0091", "0.125", "0.135", "-0.125", "0"]), None]
    products = [
        {
            "product_id": product_id,
            "product_name": rng.choice(names),
            "category": rng.choice(["Home", "Books", None]),
            "price_per_unit": prices[index % len(prices)],
        }
        for index, product_id in enumerate(_PRODUCTS[:-2])
    ]
    return {
        "cart_activity": events,
        "customer_master": customers,
        "product_catalog": products,
        "batch_receipts": _make_receipts(rng, events),
        "raw_activity_lines": _make_archived_lines(rng, events),
        "raw_customer_files": _make_archived_files(customers),
    }
