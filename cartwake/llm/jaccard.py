"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

1. Shingles unique to one document cannot contribute to an overlap, so only their count is kept.
   Documents with the same count and the same remaining shingles are deduplicated into one set.
2. Similar sets are partitioned into groups of bounded size. Each group stores the union of its
   shingles and a membership bitmap for each shingle.
3. Prefix filtering: two groups are compared only if they share a shingle that is among the rarest
   of a member of each. This holds for all linked sets, so the relevant nonzero cells of the matrix
   are found without a cross join.
4. A set's overlap with a group's union is an upper bound on its overlap with any member. Exact
   overlaps are computed only for sets whose bound meets the threshold.
5. Links are counted and contracted to star graphs locally. Individual pairs are never emitted.

A *family* is a MinHash bucket. Counting every link requires comparing all pairs of groups in a
large family. Finding components is cheaper: sets connected by an initial linear pass form a
cluster (the ``clan`` column), and groups in the same cluster need not be compared.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    equal_null,
    explode,
    floor,
    format_string,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log2,
    md5,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cartwake.functions.measures import alias_columns, null_as_zero
from cartwake.llm.batches import map_partitions
from cartwake.llm.lookups import BLOCK_BYTES, DocumentBlocks, KeyLookupFn, Lookup
from cartwake.llm.ragged import Ragged, sum_by_key
from cartwake.llm.words import shingle_sets
from cartwake.mining.graphs import connected_components
from cartwake.operators.skew import skew_join
from cartwake.session import settings
from cartwake.workspace import materialize

# Frequencies are ranked in log-scale buckets, with this many buckets per doubling.
_STEPS_PER_DOUBLING = 3
_GROUP_SHINGLES = 1 << 21
_SHINGLES_AT_ONCE = 4096
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MATRIX = """
    group_id long, family long, clan long, probes array<long>, anchors array<long>,
    set_ids array<binary>, sizes array<long>, copies array<long>, shingles binary, bits binary
"""
_LINKS = "set_id binary, center binary, n_links long"


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings. Documents are linked if their Jaccard similarity is at least ``min_percent``.

    Attributes:
        shingle_words: Number of words per shingle. Text is split on spaces and A-Z are lowercased.
            Shorter text forms a single shingle. Text that is null or has no words is never linked.
        min_percent: Minimum similarity for a link, as a percentage from 1 to 100.
        group_size: Approximate limit on distinct sets per group. Does not affect results.
        block_bytes: Approximate bytes of text a task holds at once. Does not affect results.
    """

    shingle_words: int = 5
    min_percent: int = 80
    group_size: int = 512
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 1 <= self.min_percent <= 100:
            raise ValueError(
                "Need at least one word per shingle and a percentage from 1 to 100"
            )


def near_duplicate_components(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` is the
    number of other rows linked to it. Rows with duplicate ids are separate documents. Null ids are
    included, but ``component_id`` is null only if every id in the component is null. Other input
    columns are ignored.
    """
    component_id = col("first.doc_id").alias("component_id")
    components = _assign_components(docs, join, _find_all_links)
    return components.select("doc_id", "n_shingles", component_id, "n_links")


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    Ties are broken by text hash. Rows with the same id and text, even empty text, are deduplicated.
    Links are not counted, which avoids all-pairs comparison in large families of near-duplicates.
    """
    components = _assign_components(docs, join, _find_spanning_links)
    canonical_keys = components.select(col("first").alias("identity")).distinct()
    keyed_df = docs.select(
        alias_columns(identity=_row_key(xxhash64("text")), row=struct("*"))
    )
    return (
        keyed_df.dropDuplicates(["identity"])
        .join(canonical_keys, "identity", "left_semi")
        .select("row.*")
    )


def _row_key(text_hash: Column) -> Column:
    """Build a key that identifies a row and sorts by id with nulls last."""
    is_null_id = col("doc_id").isNull()
    return struct(is_null_id.alias("no_id"), "doc_id", text_hash.alias("text_hash"))


def _assign_components(
    docs: DataFrame,
    join: JaccardJoin,
    find_links: Callable[[DataFrame, JaccardJoin], DataFrame],
) -> DataFrame:
    """Return each row with its ``n_links`` and its component's smallest row key, ``first``."""
    # This step has by far the largest shuffles, and their files are unused once it is materialized.
    with settings(docs.sparkSession, _FREE_SHUFFLE_FILES):
        sets = materialize(_shared_shingles(docs, join))
    keyed_df = sets.select(
        "doc_id", "n_shingles", "set_id", _row_key(col("text_hash")).alias("own")
    )
    is_candidate = col("set_id").isNotNull()

    links = find_links(
        sets.where(is_candidate).withColumn("clan", lit(None).cast("long")), join
    )
    components = connected_components(links.select("set_id", "center")).toDF(
        "set_id", "component"
    )
    set_stats = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    set_stats = set_stats.join(components, "set_id", "left")
    assigned_df = skew_join(keyed_df.where(is_candidate), set_stats, ["set_id"], "left")
    assigned_df = materialize(
        assigned_df.withColumn("component", coalesce("component", "set_id"))
    )
    canonical_keys = assigned_df.groupBy("component").agg(F.min("own").alias("first"))

    all_docs = skew_join(assigned_df, canonical_keys, ["component"]).unionByName(
        keyed_df.where(~is_candidate), allowMissingColumns=True
    )
    canonical_key = when(col("n_links") > 0, col("first")).otherwise(col("own"))
    return all_docs.select(
        "doc_id",
        "n_shingles",
        *alias_columns(first=canonical_key, n_links=null_as_zero("n_links")),
    )


def _shared_shingles(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    """Find each row's ``shared`` shingles, rarest first. ``set_id`` is null if it has too few."""
    blocks = DocumentBlocks(docs, join.block_bytes)
    # Count by the high hash bits only. A collision just overestimates a shingle's frequency.
    key_bits = 31 + blocks.count.bit_length()

    def to_keys(shingles: Ragged) -> np.ndarray:
        return (shingles.values >> (64 - key_bits)).view(np.int64)

    def bucket_frequencies(counts: DataFrame) -> DataFrame:
        bucket = floor(_STEPS_PER_DOUBLING * log2("count")).cast("byte")
        return counts.where("count > 1").select("key", bucket.alias("value"))

    def summarize(texts: pa.Array, lookup_buckets: KeyLookupFn) -> list:
        shingles = shingle_sets(texts, join.shingle_words)
        freq_buckets = lookup_buckets(to_keys(shingles))
        sizes = shingles.lengths
        min_overlap = _ceil_div(join.min_percent * sizes, 100)
        mask = (freq_buckets > 0) & np.repeat(
            shingles.sums(freq_buckets > 0) >= min_overlap, sizes
        )
        shared = shingles.where(mask)
        freq_buckets = freq_buckets[mask]
        order = np.lexsort([freq_buckets, shared.owners])
        shared = Ragged(shared.values[order], shared.offsets)
        return [
            sizes,
            shared.to_binary(),
            _family_minhash(shared, freq_buckets[order], min_overlap),
        ]

    lookup = Lookup(
        keys_of=lambda texts: to_keys(shingle_sets(texts, join.shingle_words)),
        key_bits=key_bits,
        table=bucket_frequencies,
        value_type=np.int8,
        summarize=summarize,
        columns="n_shingles long, shared binary, family long",
    )
    content = concat(format_string("%d ", "n_shingles").cast("binary"), "shared")
    set_id = when(length("shared") > 0, unhex(md5(content)))
    return blocks.look_up(lookup).withColumn("set_id", set_id)


def _family_minhash(
    shared: Ragged, freq_buckets: np.ndarray, min_overlap: np.ndarray
) -> np.ndarray:
    """Compute a MinHash that similar sets are likely to share.

    Uses only shingles close in frequency to the last shingle of the set's filtering prefix. Rarer
    shingles come from edits and would split a family. Much more frequent ones are boilerplate and
    would merge unrelated families.
    """
    pivot_buckets = freq_buckets[
        np.repeat(shared.offsets[1:] - min_overlap, shared.lengths)
    ]
    in_range = np.abs(freq_buckets - pivot_buckets) <= 2 * _STEPS_PER_DOUBLING
    return shared.where(in_range).reduce(np.minimum).view(np.int64)


def _find_all_links(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return star edges that count each link once, excluding links within a cluster."""
    matrix = _build_group_matrix(sets, _find_large_families(sets, join), join)
    return _links(matrix, _candidate_group_pairs(matrix), join.min_percent)


def _find_spanning_links(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return star edges that preserve connectivity. Counts only indicate that a set has a link.

    The first pass compares each group in a large family with that family's leader group, and the
    leaders with each other. Resulting components larger than ``group_size`` become clusters. The
    second pass finds all remaining links.
    """
    large_families = _find_large_families(sets, join)
    if large_families.isEmpty():
        return _find_all_links(sets, join)
    matrix = _build_group_matrix(
        skew_join(sets, large_families, ["family"], "left_semi"), large_families, join
    )
    leaders = matrix.groupBy("family").agg(F.min("group_id").alias("a"))
    family_pairs = skew_join(
        matrix.select("family", col("group_id").alias("b")), leaders, ["family"]
    )
    leader_pairs = _candidate_group_pairs(
        matrix.join(leaders.select("a").toDF("group_id"), "group_id", "semi")
    )
    group_pairs = family_pairs.select("a", "b").where("a != b").union(leader_pairs)
    initial_links = _links(matrix, group_pairs, join.min_percent)

    components = connected_components(initial_links.select("set_id", "center")).toDF(
        "set_id", "component"
    )
    large_components = (
        components.groupBy("component").count().where(col("count") > join.group_size)
    )
    clusters = skew_join(components, large_components, ["component"]).withColumn(
        "clan", xxhash64("component")
    )
    sets = skew_join(
        sets.drop("clan"), materialize(clusters["set_id", "clan"]), ["set_id"], "left"
    )
    return initial_links.union(
        _find_all_links(sets.withColumn("family", xxhash64("family", "clan")), join)
    )


def _find_large_families(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return each ``family`` too large for one group, with the number of ``groups`` it needs."""
    load = greatest(lit(1 / join.group_size), col("n_shingles") / _GROUP_SHINGLES)
    sizes = sets.select("family", "set_id", "n_shingles").distinct()
    group_counts = sizes.groupBy("family").agg(ceil(F.sum(load)).alias("groups"))
    return materialize(group_counts.where("groups > 1"))


def _build_group_matrix(
    sets: DataFrame, large_families: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Build one row per group, hash-partitioning each large family into multiple groups."""
    distinct_sets = sets.groupBy(
        "set_id", "family", "clan", "n_shingles", "shared"
    ).count()
    salt = pmod(xxhash64("set_id"), coalesce("groups", lit(1)))
    members = skew_join(distinct_sets, large_families, ["family"], "left")
    members = members.withColumn("group_id", xxhash64("family", salt))

    def build_groups(rows: Iterator[dict]) -> Iterator[tuple]:
        for group_key, group in groupby(rows, itemgetter("group_id", "family", "clan")):
            yield *group_key, *_serialize_group(list(group), join.min_percent)

    partitioned_df = members.repartition("group_id").sortWithinPartitions(
        "group_id", "set_id"
    )
    return materialize(
        map_partitions(partitioned_df, build_groups, StructType.fromDDL(_MATRIX))
    )


def _serialize_group(members: list[dict], percent: int) -> tuple:
    sets = [np.frombuffer(member["shared"], np.int64) for member in members]
    sizes = [member["n_shingles"] for member in members]
    union, _ = sum_by_key(np.concatenate(sets))
    bits = np.zeros((len(union), _ceil_div(len(sets), 8)), np.uint8)
    for i, shingles in enumerate(sets):
        bits[np.searchsorted(union, shingles), i // 8] |= 0x80 >> i % 8

    def get_prefix_shingles(numerator: int, denominator: int) -> np.ndarray:
        """Return shingles that must intersect any overlap covering this fraction of a member."""
        prefixes = [
            shingles[
                : max(len(shingles) - _ceil_div(numerator * size, denominator) + 1, 0)
            ]
            for shingles, size in zip(sets, sizes, strict=True)
        ]
        return sum_by_key(np.concatenate(prefixes))[0]

    # At similarity t, an overlap covers t of the larger set and 2t / (1 + t) of the smaller one.
    probes = get_prefix_shingles(percent, 100)
    anchors = get_prefix_shingles(2 * percent, 100 + percent)
    set_ids, copies = (
        [member[name] for member in members] for name in ("set_id", "count")
    )
    return probes, anchors, set_ids, sizes, copies, union.tobytes(), bits.tobytes()


def _candidate_group_pairs(matrix: DataFrame) -> DataFrame:
    """Return group pairs (``a``, ``b``) that share a prefix shingle but not a cluster."""
    probes = matrix.select("group_id", "clan", explode("probes")).toDF(
        "a", "own", "shingle"
    )
    anchors = matrix.select("group_id", "clan", explode("anchors")).toDF(
        "b", "clan", "shingle"
    )
    is_clustered = isnotnull("clan")
    unclustered_pairs = probes.join(anchors.where(~is_clustered), "shingle").where(
        "a != b"
    )
    # Join to clusters before expanding to their groups, so intra-cluster pairs are never generated.
    cluster_hits = probes.join(
        anchors.where(is_clustered).drop("b").distinct(), "shingle"
    )
    clustered_pairs = cluster_hits.where(~equal_null("own", "clan")).join(
        anchors, ["shingle", "clan"]
    )
    pairs = unclustered_pairs.unionByName(clustered_pairs)
    return pairs.select(
        alias_columns(a=least("a", "b"), b=greatest("a", "b"))
    ).distinct()


def _links(matrix: DataFrame, meetings: DataFrame, percent: int) -> DataFrame:
    """Return each linked set's ``n_links`` and star ``center`` per group pair in ``meetings``.

    Each unclustered group is also compared with itself.
    """
    group_struct = struct("set_ids", "sizes", "copies", "shingles", "bits")
    for join_key, side in [("a", "queries"), ("b", "group")]:
        groups_df = matrix.select(
            col("group_id").alias(join_key), group_struct.alias(side)
        )
        meetings = skew_join(meetings, groups_df, [join_key])
    self_pairs = matrix.where(isnull("clan")).select(group_struct, lit(None))
    meetings = meetings.select("queries", "group").union(self_pairs)

    def compare_groups(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            queries = _ShingleGroup(**row["queries"])
            yield from _iter_star_edges(
                queries,
                _ShingleGroup(**row["group"]) if row["group"] else queries,
                percent,
            )

    return materialize(
        map_partitions(meetings, compare_groups, StructType.fromDDL(_LINKS))
    )


class _ShingleGroup:
    """A deserialized group: its members, the union of their shingles, and a membership bitmap."""

    def __init__(
        self, set_ids: list, sizes: list, copies: list, shingles: bytes, bits: bytes
    ):
        self.set_ids = set_ids
        self.sizes = np.array(sizes)
        self.copies = np.array(copies)
        self.union = np.frombuffer(shingles, np.int64)
        self._bits = np.frombuffer(bits, np.uint8).reshape(len(self.union), -1)

    def holders(self, indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of the 0/1 shingle-by-member matrix for the given union indices."""
        for start in range(0, len(indices), _SHINGLES_AT_ONCE):
            rows = self._bits[indices[start : start + _SHINGLES_AT_ONCE]]
            yield np.unpackbits(rows, axis=1, count=len(self.sizes)).astype(np.float32)


def _compute_link_matrix(
    queries: _ShingleGroup, group: _ShingleGroup, percent: int
) -> np.ndarray:
    """Return a boolean matrix of the query-member pairs that meet the similarity threshold."""
    _, query_indices, group_indices = np.intersect1d(
        queries.union, group.union, assume_unique=True, return_indices=True
    )
    upper_bound = sum(
        batch.sum(axis=0, dtype=np.int64) for batch in queries.holders(query_indices)
    )
    is_candidate = 100 * upper_bound >= percent * np.maximum(
        queries.sizes, group.sizes.min()
    )
    overlap = np.zeros((len(queries.sizes), len(group.sizes)), np.int64)
    if is_candidate.any():
        for query_bits, member_bits in zip(
            queries.holders(query_indices), group.holders(group_indices), strict=True
        ):
            overlap[is_candidate] += (
                query_bits[:, is_candidate].T @ member_bits
            ).astype(np.int64)
    return 100 * overlap >= percent * (queries.sizes[:, None] + group.sizes - overlap)


def _iter_star_edges(
    queries: _ShingleGroup, group: _ShingleGroup, percent: int
) -> Iterator[tuple]:
    adjacency = _compute_link_matrix(queries, group, percent)
    query_links = adjacency @ group.copies
    member_links = queries.copies @ adjacency
    if group is queries:
        query_links -= adjacency.diagonal()
        member_links[:] = 0
        np.fill_diagonal(adjacency, True)

    # Propagate labels until each set's center is its smallest reachable query index.
    sentinel = len(queries.sizes)
    centers, prev_centers = np.arange(sentinel), None
    while not np.array_equal(centers, prev_centers):
        member_centers = np.where(adjacency, centers[:, None], sentinel).min(axis=0)
        centers, prev_centers = (
            np.where(adjacency, member_centers, sentinel).min(axis=1),
            centers,
        )

    sides = (queries, query_links, centers), (group, member_links, member_centers)
    for side, counts, side_centers in sides:
        for i in np.flatnonzero(counts):
            yield side.set_ids[i], queries.set_ids[side_centers[i]], int(counts[i])


def _ceil_div(value: int | np.ndarray, divisor: int) -> int | np.ndarray:
    return -(-value // divisor)
