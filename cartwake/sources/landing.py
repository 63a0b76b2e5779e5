"""Writers that land DataFrames in a lake in the raw formats that the daily jobs read.

Each batch is written to a hidden staging directory and then moved into place, so running jobs never
see partial files. Existing batches are not modified.
"""

import logging
import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    lit,
    pmod,
    replace,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from cartwake.functions.times import ISO_MICROSECONDS
from cartwake.schemas import CUSTOMER_FIELDS, EVENT_FIELDS, EVENT_TIME_KEY
from cartwake.sources.lake import CUSTOMERS, RAW, Lake
from cartwake.sources.storage import Storage

log = logging.getLogger(__name__)

_FILES_PER_SHARD = 4


@dataclass(frozen=True)
class Receipt:
    """The ID, output directories and row count of a landed batch."""

    batch_id: str
    paths: tuple[str, ...]
    rows: int


def land_activity(events: DataFrame, lake: Lake) -> Receipt:
    """Append events as JSON Lines to the raw directory for their ``batch_date``."""
    batch_id = uuid.uuid4().hex
    storage = Storage(events.sparkSession, lake.root)
    observation = Observation()
    dir_name = replace(col("batch_date").cast("string"), lit("-"))
    output_df = (
        events.select(dir_name.alias("day"), *EVENT_FIELDS)
        .withColumnRenamed("event_ts", EVENT_TIME_KEY)
        .observe(observation, count("*").alias("rows"))
    )
    with storage.temporary_folder(lake.path()) as temp_dir:
        staging_dir = f"{temp_dir}/lines"
        output_df.write.partitionBy("day").option(
            "timestampNTZFormat", ISO_MICROSECONDS
        ).json(staging_dir)
        targets = {
            f"{staging_dir}/{name}": lake.path(
                RAW, name.removeprefix("day="), f"cart_data_{batch_id}"
            )
            for name in storage.names(staging_dir)
        }
        storage.move(targets)
    row_count = observation.get["rows"] if targets else 0
    log.info(
        "Landed %d events of %d days as batch %s", row_count, len(targets), batch_id
    )
    return Receipt(batch_id, tuple(targets.values()), row_count)


def land_customers(
    customers: DataFrame, lake: Lake, max_file_records: int = 10_000
) -> Receipt:
    """Append customers to the lake as JSON array files of at most ``max_file_records`` records."""
    if max_file_records < 1:
        raise ValueError("A file must be allowed at least one record")
    batch_id = uuid.uuid4().hex
    storage = Storage(customers.sparkSession, lake.customer_path())
    row_count = customers.count()
    num_shards = max(1, math.ceil(row_count / (max_file_records * _FILES_PER_SHARD)))

    # Assign records to files by content alone, so task retries are deterministic.
    shard_window = Window.partitionBy("shard").orderBy("record")
    json_arrays = (
        customers.select(
            pmod(xxhash64(*customers.columns), lit(num_shards)).alias("shard"),
            struct(*CUSTOMER_FIELDS).alias("record"),
        )
        .withColumn(
            "file_no", floor((row_number().over(shard_window) - 1) / max_file_records)
        )
        .groupBy("shard", "file_no")
        .agg(to_json(collect_list("record")).alias("text"))
    )
    path = lake.customer_path(CUSTOMERS, f"customer_master_{batch_id}")
    with storage.temporary_folder(lake.customer_path()) as temp_dir:
        json_arrays.select("text").write.option("maxRecordsPerFile", 1).text(
            f"{temp_dir}/arrays"
        )
        storage.move({f"{temp_dir}/arrays": path})
    log.info("Landed %d customer records in %s", row_count, path)
    return Receipt(batch_id, (path,), row_count)
