"""Skew-tolerant joins and group aggregates.

One automated account can produce a third of a shop's events. A plain ``groupBy`` handles this with
partial aggregation before the shuffle, but a window sends the entire group to one task.
Use :func:`with_group_aggregates` instead of a window, :func:`salted_join` to join a stored table,
and :func:`skew_join` to join an intermediate result that would be expensive to sample.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile, zip_longest

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from cartwake.functions.measures import alias_columns, null_as_zero
from cartwake.workspace import materialize

# Groups with fewer rows than this setting are never split, regardless of their share of the data.
MIN_HOT_ROWS_SETTING = "spark.cartwake.skew.minHotRows"
_DEFAULT_MIN_HOT_ROWS = 50_000
# Tables whose files total at most this many bytes fit in one task and are not sampled.
MIN_SAMPLED_BYTES_SETTING = "spark.cartwake.skew.minSampledBytes"
_DEFAULT_MIN_SAMPLED_BYTES = 10 << 20

# Expected number of rows sampled from the smallest hot group.
_SAMPLED_PER_HOT_GROUP = 50
_PIECES_PER_PARTITION = 4
# Maximum 64-bit words in the :func:`split_by_key_bitmap` bitmap. A million keys set 3% of its bits.
_SIEVE_WORDS = 1 << 19

_SALT = "_salt"
_KEY_HASH = "_key_hash"

AggregationLevel = tuple[Sequence[str], Mapping[str, Column]]


def max_chunks(spark: SparkSession) -> int:
    """Return the maximum number of equal chunks per table. A group larger than a chunk is hot."""
    return _PIECES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotGroups:
    """The groups of ``keys`` with more than ``piece_rows`` rows, the target chunk size.

    ``sizes`` maps each group's key hash to its estimated row count. There are at most
    :func:`max_chunks` hot groups, regardless of table size. ``table_rows`` is the estimated total
    row count, or 0 for a small table.
    """

    keys: tuple[str, ...]
    sizes: Mapping[int, float]
    piece_rows: float
    table_rows: float

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def contains_row(self) -> Column:
        """Return a predicate that matches rows in a hot group."""
        return xxhash64(*self.keys).isin(*self.sizes)

    def pieces_of_row(self) -> Column:
        """Return the chunk count for each row's group: a power of two, or 1 if it is not hot."""
        hashes_by_chunk_count = {}
        for key_hash, size in self.sizes.items():
            num_chunks = 2 ** math.ceil(math.log2(size / self.piece_rows))
            hashes_by_chunk_count.setdefault(num_chunks, []).append(key_hash)
        key_hash = xxhash64(*self.keys)
        cases = [
            when(key_hash.isin(hashes), count)
            for count, hashes in hashes_by_chunk_count.items()
        ]
        return coalesce(*cases, lit(1))


def _estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate in bytes, based on file sizes."""
    return rows._jdf.queryExecution().analyzed().stats().sizeInBytes()


def _will_be_broadcast(rows: DataFrame) -> bool:
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return _estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def find_hot_groups(rows: DataFrame, *levels: Sequence[str]) -> list[HotGroups]:
    """Find the hot groups for each list of keys in ``levels`` using a single sampling job.

    The estimates only affect partitioning, never query results. A table that fits in one task is
    not sampled.
    """
    spark = rows.sparkSession
    num_chunks = max_chunks(spark)
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS)))
    min_bytes = int(
        spark.conf.get(MIN_SAMPLED_BYTES_SETTING, str(_DEFAULT_MIN_SAMPLED_BYTES))
    )
    is_small = _estimated_bytes(rows) <= min_bytes
    largest_groups = (
        [] if is_small else _largest_groups(rows, levels, min_rows, num_chunks)
    )
    table_rows = largest_groups[0].size if largest_groups else 0
    rows_per_chunk = max(min_rows, table_rows / num_chunks)
    hot = [group for group in largest_groups if group.size > rows_per_chunk]
    return [
        HotGroups(
            tuple(keys),
            {group.key_hash: group.size for group in hot if group.level == level},
            rows_per_chunk,
            table_rows,
        )
        for level, keys in enumerate(levels)
    ]


def _largest_groups(
    rows: DataFrame, levels: Sequence[Sequence[str]], min_rows: int, per_level: int
) -> list[Row]:
    """Return estimated group sizes above ``min_rows``, descending, with the table total first."""
    fraction = min(1.0, _SAMPLED_PER_HOT_GROUP / min_rows)
    grand_total_key = lit(0)
    key_hashes = array(*[xxhash64(*keys) for keys in levels], grand_total_key)
    return (
        rows.sample(fraction=fraction, seed=0)
        .select(posexplode(key_hashes).alias("level", "key_hash"))
        .groupBy("level", "key_hash")
        .agg((F.count("*") / fraction).alias("size"))
        .where(col("size") > min_rows)
        .orderBy(desc("size"))
        .take(1 + per_level * len(levels))
    )


def with_group_aggregates(
    rows: DataFrame,
    *levels: AggregationLevel,
    row_id: str,
    reads: Sequence[str] = ("*",),
    hot: Sequence[HotGroups] | None = None,
) -> DataFrame:
    """Add group aggregates at several nested levels to every row, using a single shuffle.

    Non-hot groups use a window. Hot groups are salted across tasks, and their aggregates come from
    a separate ``groupBy`` whose result, one row per hot group, is broadcast.

    Args:
        rows: The input DataFrame, which is sampled for hot groups.
        levels: Grouping keys and their named aggregates, from coarsest to finest. Each level
            extends the previous level's keys and may reference its aggregates. Spark sorts fastest
            when the first key has the highest cardinality.
        row_id: A column that is unique per row, used to salt the finest level.
        reads: The columns used by the keys and aggregates. If several levels have hot groups, these
            columns are materialized for the hot rows so that the input is scanned at most twice.
        hot: The hot groups for each level, if the caller has already sampled for them.
    """
    level_keys = [keys for keys, _ in levels]
    hot_levels = list(takewhile(bool, hot or find_hot_groups(rows, *level_keys)))
    hot_rows, shuffle_keys = rows, level_keys[0]
    if len(hot_levels) > 1:
        hot_rows = materialize(rows.where(hot_levels[0].contains_row()).select(*reads))
    if hot_levels:
        salt_keys = [*level_keys[1:], [row_id]]
        rows = rows.withColumn(
            _SALT, _salt(hot_levels, salt_keys, max_chunks(rows.sparkSession))
        )
        shuffle_keys = [*shuffle_keys, _SALT]

    for (keys, aggregates), hot_groups in zip_longest(levels, hot_levels):
        # All levels require the same sort order, so Spark sorts only once.
        window = (
            Window.partitionBy(*shuffle_keys, *keys[len(level_keys[0]) :])
            .orderBy(*level_keys[-1][len(keys) :])
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        rows = rows.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
        if hot_groups:
            hot_rows = hot_rows.where(hot_groups.contains_row())
            hot_aggs = hot_rows.groupBy(*keys).agg(
                struct(*alias_columns(**aggregates)).alias("_whole")
            )
            rows = _override_hot_aggregates(rows, hot_aggs, keys)
            hot_rows = _override_hot_aggregates(hot_rows, hot_aggs, keys)
    return rows.drop(_SALT)


def _salt(
    hot_levels: list[HotGroups], salt_keys: list[Sequence[str]], num_chunks: int
) -> Column:
    """Build a salt from the next level's keys for hot groups, using 0 for all other groups.

    This keeps a non-hot subgroup of a hot group (such as one product of a busy account) in one task.
    """
    salt, is_hot = lit(0), lit(True)
    for hot, next_level_keys in zip(hot_levels, salt_keys, strict=False):
        is_hot &= hot.contains_row()
        salt = when(
            is_hot, pmod(xxhash64(*next_level_keys), lit(num_chunks))
        ).otherwise(salt)
    return salt


def _override_hot_aggregates(
    rows: DataFrame, hot_aggs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the values in ``hot_aggs`` to rows in hot groups, overriding any window results."""
    agg_struct = col("_whole")
    agg_columns = {
        name: when(agg_struct.isNotNull(), agg_struct[name]).otherwise(
            col(name) if name in rows.columns else None
        )
        for name in hot_aggs.schema["_whole"].dataType.names
    }
    return (
        null_safe_join(rows, broadcast(hot_aggs), keys, "left")
        .withColumns(agg_columns)
        .drop("_whole")
    )


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join in which adaptive query execution (AQE) can always split a hot key.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. Joining events to an aggregate on the
    same key meets neither condition. A redundant join key forces dedicated shuffles for the join.
    Spark still broadcasts a side whose measured size is small enough.
    """
    first_key = keys[0]
    key_hash = xxhash64(col(first_key).try_cast(left.schema[first_key].dataType))
    return (
        left.withColumn(_KEY_HASH, key_hash)
        .join(right.withColumn(_KEY_HASH, key_hash), [*keys, _KEY_HASH], how)
        .drop(_KEY_HASH)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_id: str = "event_seq",
    sample_from: DataFrame | None = None,
    hot: HotGroups | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``rows`` across tasks.

    AQE detects skew by compressed size, so it misses large groups of nearly identical rows. This
    join uses row counts instead. Only ``lookup`` rows with hot keys are replicated, once per chunk
    of their key. Salting is skipped if Spark will broadcast ``lookup``.

    Args:
        rows: The large side, which is sampled.
        lookup: The side with few rows per key.
        keys: The join keys.
        how: The join type.
        row_id: A column of ``rows`` that varies within a key, used to assign rows to chunks.
        sample_from: A cheaper DataFrame with the same hot keys, sampled instead of ``rows``.
        hot: The hot keys, if the caller has already sampled for them.
    """
    is_broadcast = _will_be_broadcast(lookup)
    if hot is None and not is_broadcast:
        (hot,) = find_hot_groups(rows if sample_from is None else sample_from, keys)
    if is_broadcast or not hot:
        return skew_join(rows, lookup, keys, how)
    cast_lookup = lookup.withColumns(
        {k: col(k).try_cast(rows.schema[k].dataType) for k in keys}
    )
    return replicated_join(rows, cast_lookup, keys, hot.pieces_of_row(), row_id, how)


def replicated_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    num_chunks: Column,
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join by salting ``rows`` on ``row_id`` and replicating ``lookup`` rows ``num_chunks`` times.

    ``num_chunks`` is evaluated on both sides and must be the same for all rows with the same key.
    """
    salted_rows = rows.withColumn(_SALT, pmod(F.hash(row_id), num_chunks))
    replicated_lookup = lookup.withColumn(
        _SALT, explode(sequence(lit(0), num_chunks - 1))
    )
    return skew_join(salted_rows, replicated_lookup, [*keys, _SALT], how).drop(_SALT)


def split_by_key_bitmap(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for the keys in ``lookup``.

    The lookup keys are broadcast as a bitmap of bounded size, so ``rows`` is not shuffled. A later
    exact join only needs to shuffle the possible matches. Null keys match each other, and the key
    types must be the same on both sides.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    is_set = null_as_zero("_bits").bitwiseAND(bit_mask) != 0
    return joined.where(is_set).select(rows.columns), joined.where(~is_set).select(
        rows.columns
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
