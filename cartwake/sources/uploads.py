"""Producer job that uploads events and customers in small batches and writes a receipt for each."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    replace,
    sort_array,
    struct,
    to_json,
    when,
)

from cartwake.errors import JOB_ERRORS
from cartwake.functions.measures import alias_columns, null_as_zero
from cartwake.functions.times import ISO_MICROSECONDS
from cartwake.operators.ordered import position, with_ordered_windows
from cartwake.operators.skew import skew_join
from cartwake.schemas import (
    CUSTOMER_FIELDS,
    EVENT_KEYS,
    RECEIPTS,
    UPLOAD_FAILED,
    UPLOAD_SENT,
)
from cartwake.sources.file_names import extract_batch_date
from cartwake.sources.lake import CUSTOMERS, RAW, Lake
from cartwake.sources.named_files import staged_files
from cartwake.sources.raw import MissingCustomersError, scan_activity, scan_customers
from cartwake.sources.storage import Storage
from cartwake.workspace import materialize

log = logging.getLogger(__name__)

_BATCH_KEY = ["batch_date", "batch_no"]
_RECEIPTS_FOLDER = "receipts"
_RESERVED_IDS_FOLDER = f"{_RECEIPTS_FOLDER}/_reserved"


def upload_batches(
    events: DataFrame,
    customers: DataFrame,
    lake: Lake,
    events_per_batch: int = 1_000,
    customers_per_batch: int = 100,
) -> DataFrame:
    """Upload all rows and return the stored receipts with ``batch_date`` and ``batch_no``.

    Batch n of a day contains its nth chunk of events and of customer records, in input order. Each
    non-empty chunk is one file. All files are staged before any is published. On failure, the
    receipts have status 500, the error message and no file paths. Existing files and receipts are
    never modified. Only one producer may write to a lake at a time.
    """
    event = struct(*[col(name).alias(key) for name, key in EVENT_KEYS.items()])
    event_lines = _runs(events, "event_seq", event, events_per_batch)
    dated_df = customers.withColumn("batch_date", col("landed_at").cast("date"))
    customer_lines = _runs(
        dated_df, "record_seq", struct(*CUSTOMER_FIELDS), customers_per_batch
    )
    batches = materialize(_plan_batches(event_lines, customer_lines, lake))

    sorted_lines = sort_array(collect_list(struct("line_no", "text")))["text"]
    array = concat(lit("[\n"), array_join(sorted_lines, ",\n"), lit("\n]"))
    arrays = customer_lines.groupBy(_BATCH_KEY).agg(
        *alias_columns(line_no=lit(1), text=array)
    )

    def with_output_path(df: DataFrame, path_col: str) -> DataFrame:
        return df.join(
            batches.select(*_BATCH_KEY, col(path_col).alias("path")), _BATCH_KEY
        )

    try:
        with (
            staged_files(with_output_path(event_lines, "cart_log_path"), lake.path()),
            staged_files(
                with_output_path(arrays, "customer_master_path"), lake.customer_path()
            ),
        ):
            receipts = batches.withColumn("status_code", lit(UPLOAD_SENT))
    except JOB_ERRORS as error:
        log.exception("The upload to %s failed", lake.root)
        error_cols = alias_columns(
            status_code=lit(UPLOAD_FAILED), error_text=lit(_summarize_error(error))
        )
        receipts = batches.select(*_BATCH_KEY, "batch_id", *error_cols)

    now = datetime.now(UTC).replace(tzinfo=None).isoformat()
    receipts = receipts.withColumn("sent_at", lit(now).cast("timestamp_ntz"))
    receipts.to(RECEIPTS).write.mode("append").parquet(lake.path(_RECEIPTS_FOLDER))
    stored_receipts = read_receipts(events.sparkSession, lake)
    return batches.select(*_BATCH_KEY, "batch_id").join(stored_receipts, "batch_id")


def read_receipts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read all upload receipts from the lake."""
    return spark.read.schema(RECEIPTS).parquet(lake.path(_RECEIPTS_FOLDER))


def reconcile_receipts(receipts: DataFrame, lake: Lake) -> DataFrame:
    """Reconcile receipt row counts against the landed files, logging a warning on any mismatch.

    Adds ``landed_events``, ``landed_customers``, ``first_event_ts``, ``last_event_ts`` and
    ``is_contradicted``.
    """
    spark = receipts.sparkSession
    file = col("source_file")
    days = (
        receipts.select(extract_batch_date(col("cart_log_path")))
        .dropna()
        .distinct()
        .collect()
    )
    events = scan_activity(spark, lake, [day for (day,) in days]).where(
        "unreadable_text IS NULL"
    )
    time_range = alias_columns(
        first_event_ts=F.min("event_ts"), last_event_ts=F.max("event_ts")
    )
    events_by_file = events.groupBy(file.alias("cart_log_path"))
    event_stats = events_by_file.agg(F.count("*").alias("landed_events"), *time_range)
    reconciled = skew_join(receipts, event_stats, ["cart_log_path"], "left")
    try:
        records = scan_customers(spark, lake).where("unreadable_text IS NULL")
    except MissingCustomersError:
        records = events.limit(0)
    customer_counts = (
        records.groupBy(file).count().toDF("customer_master_path", "landed_customers")
    )
    reconciled = skew_join(
        reconciled, customer_counts, ["customer_master_path"], "left"
    )
    reconciled = reconciled.fillna(0, ["landed_events", "landed_customers"])
    is_mismatch = (null_as_zero("active_log_count") != col("landed_events")) | (
        null_as_zero("master_count") != col("landed_customers")
    )
    reconciled = materialize(reconciled.withColumn("is_contradicted", is_mismatch))
    if mismatch_count := reconciled.where("is_contradicted").count():
        log.warning("The files in %s contradict %d receipts", lake.root, mismatch_count)
    return reconciled


def _runs(df: DataFrame, order_col: str, record: Column, batch_size: int) -> DataFrame:
    """Serialize each row to JSON ``text`` and assign a per-day ``line_no`` and ``batch_no``."""
    json_text = to_json(record, {"timestampNTZFormat": ISO_MICROSECONDS}).alias("text")
    numbered_df = with_ordered_windows(
        df, ["batch_date"], [order_col], {"line_no": position()}
    )
    batch_no = ceil(col("line_no") / batch_size).cast("int").alias("batch_no")
    return materialize(numbered_df.select("batch_date", batch_no, "line_no", json_text))


def _plan_batches(
    event_lines: DataFrame, customer_lines: DataFrame, lake: Lake
) -> DataFrame:
    """Return each batch with an ID unique within the lake, its output paths and its row counts."""
    event_counts = event_lines.groupBy(_BATCH_KEY).agg(
        F.count("*").alias("active_log_count")
    )
    customer_counts = customer_lines.groupBy(_BATCH_KEY).agg(
        F.count("*").alias("master_count")
    )
    batches = materialize(
        event_counts.join(customer_counts, _BATCH_KEY, "full").fillna(0)
    )
    offset = F.sum("count").over(Window.orderBy("batch_date")) - col("count")
    offsets = (
        batches.groupBy("batch_date")
        .count()
        .select("batch_date", offset.alias("earlier"))
    )
    base_id = _reserve_ids(event_lines.sparkSession, lake, batches.count()) + col(
        "earlier"
    )
    batch_id = format_string("%08x", base_id + col("batch_no"))
    date_folder = replace(col("batch_date").cast("string"), lit("-"))
    log_path = format_string(f"{RAW}/%s/cart_data_%s.json", date_folder, batch_id)
    master_path = format_string(f"{CUSTOMERS}/customer_master_%s.json", batch_id)
    return batches.join(offsets, "batch_date").withColumns(
        {
            "batch_id": batch_id,
            "cart_log_path": when(col("active_log_count") > 0, log_path),
            "customer_master_path": when(col("master_count") > 0, master_path),
        }
    )


def _reserve_ids(spark: SparkSession, lake: Lake, count: int) -> int:
    """Reserve the next ``count`` IDs and return the previous highest ID.

    The IDs stay reserved even if the run later fails.
    """
    storage = Storage(spark, lake.root)
    folder = lake.path(_RESERVED_IDS_FOLDER)
    last_reserved_id = max(map(int, storage.names(folder)), default=0)
    if count:
        storage.make_marker(f"{folder}/{last_reserved_id + count}")
    return last_reserved_id


def _summarize_error(error: Exception) -> str:
    return " ".join([f"{type(error).__name__}:", *str(error).splitlines()[:2]])
