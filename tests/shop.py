"""Builders for small test tables and raw files. All customers and purchases are synthetic."""

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal
from io import StringIO
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwake import schemas
from cartwake.operators.skew import MIN_HOT_ROWS_SETTING, MIN_SAMPLED_BYTES_SETTING
from cartwake.sources.lake import Lake

DAY = date(2026, 6, 1)
NEXT_DAY = date(2026, 6, 2)
BASE_TIMESTAMP = datetime(2026, 6, 1, 10)

# Exercise the large-input code paths on small data: split hot keys and disable auto-broadcast joins.
LARGE_DATA_CONF = {
    MIN_HOT_ROWS_SETTING: "3",
    MIN_SAMPLED_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

TABLE_SCHEMAS = {
    "cart_activity": schemas.ACTIVITY,
    "customer_master": schemas.CUSTOMERS,
    "product_catalog": schemas.PRODUCTS,
    "batch_receipts": schemas.RECEIPTS,
    "raw_activity_lines": schemas.ARCHIVED_LINES,
    "raw_customer_files": schemas.ARCHIVED_FILES,
}


def at(minute: float) -> datetime:
    """Return the timestamp ``minute`` minutes after :data:`BASE_TIMESTAMP`."""
    return BASE_TIMESTAMP + timedelta(minutes=minute)


def make_event(
    minute: float | None, user: str | None, kind: str | None, **fields: object
) -> dict:
    """Build a successful event with batch date :data:`DAY`. ``fields`` override the defaults."""
    return {
        "batch_date": DAY,
        "source_file": "raw/20260601/a.json",
        "event_ts": None if minute is None else at(minute),
        "user_id": user,
        "session_id": user,
        "activity_type": kind,
        "status": "success",
        **fields,
    }


def cart(
    minute: float | None,
    user: str | None,
    action: str = "add",
    product: str | None = "p1",
    quantity: int | None = 2,
    price: str | None = "40.00",
    **fields: object,
) -> dict:
    """Build a cart event."""
    line_item = {
        "product_id": product,
        "quantity": quantity,
        "cart_price": price and Decimal(price),
    }
    return make_event(minute, user, f"cart-{action}", **line_item, **fields)


def checkout(minute: float | None, user: str | None, **fields: object) -> dict:
    """Build a checkout event."""
    return make_event(minute, user, "checkout", **fields)


def customer(user: str | None, **fields: object) -> dict:
    """Build a customer record."""
    return {
        "source_file": "prod/a.json",
        "landed_at": BASE_TIMESTAMP,
        "user_id": user,
        **fields,
    }


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    numbered_rows = [
        {"event_seq": n, "record_seq": n, **row} for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(numbered_rows, to_arrow_schema(schema))


def make_events_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create an events DataFrame, numbering rows from 1 in input order."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schemas.ACTIVITY), schemas.ACTIVITY
    )


def make_customers_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a customers DataFrame, numbering rows from 1 in input order."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schemas.CUSTOMERS), schemas.CUSTOMERS
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to ``data_dir`` as Parquet and return its path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table(data_dir: str | Path, name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def to_json_line(row: dict) -> str:
    """Serialize an event as a JSON line in the storefront's raw format."""
    fields = {
        name: row[name] for name in schemas.EVENT_FIELDS if row.get(name) is not None
    }
    if event_ts := fields.pop("event_ts", None):
        fields["timestamp"] = event_ts.isoformat()
    return json.dumps(fields, default=float)


def write_raw_file(
    lake: Lake, name: str, *lines: dict | str, age_days: int = 0
) -> None:
    """Write a raw file from events and literal lines, backdating its mtime by ``age_days``."""
    path = Path(lake.path(name))
    path.parent.mkdir(parents=True, exist_ok=True)
    texts = [line if isinstance(line, str) else to_json_line(line) for line in lines]
    path.write_text("\n".join(texts), encoding="utf-8")
    mtime = (datetime.now() - timedelta(age_days)).timestamp()
    os.utime(path, (mtime, mtime))


def write_customer_file(lake: Lake, *users: str) -> None:
    """Write a customer file with one record per user."""
    write_raw_file(
        lake, "prod/a.json", json.dumps([{"user_id": user} for user in users], indent=2)
    )


def list_files(directory: str) -> set[Path]:
    """List all files under ``directory`` recursively."""
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_final_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if ``df`` has been collected."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def jobs_counted(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
        job_ids += sc.statusTracker().getJobIdsForGroup(job_group)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@contextmanager
def work_measured(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield the block's metrics, set on exit: shuffle write ``bytes`` and ``rows``, and ``stages``."""
    metrics = SimpleNamespace()
    sc = spark.sparkContext
    with jobs_counted(spark) as job_ids:
        yield metrics
        sc._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = {
        stage
        for job in job_ids
        for stage in sc.statusTracker().getJobInfo(job).stageIds
    }
    retained_ids = [
        stage for stage in stage_ids if sc.statusTracker().getStageInfo(stage)
    ]
    metrics.stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(stage) for stage in retained_ids
    ]
    metrics.bytes = sum(stage.shuffleWriteBytes() for stage in metrics.stages)
    metrics.rows = sum(stage.shuffleWriteRecords() for stage in metrics.stages)


def on_day(day_offset: int) -> dict[str, date]:
    """Return a ``batch_date`` override for the partition ``day_offset`` days after :data:`DAY`."""
    return {"batch_date": DAY + timedelta(day_offset)}
