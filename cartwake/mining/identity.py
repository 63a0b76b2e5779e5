"""Identity resolution: find accounts that belong to one person, so each person gets one offer.

Accounts that share a contact or a normalized name and address are each linked to the smallest
``user_id`` among them. The edge count therefore stays linear, even for a switchboard number shared
by millions of accounts. Fuzzy matching uses blocking and prefilters with no false negatives,
comparing addresses first and then the names at similar addresses.
"""

import math
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    bit_count,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    lower,
    nullif,
    overlay,
    pmod,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    translate,
    trim,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from cartwake.functions.measures import null_as_false, alias_columns, row_digest
from cartwake.functions.offers import discount
from cartwake.functions.text import normalize_email, normalize_phone
from cartwake.mining.graphs import connected_components
from cartwake.operators.dimensions import latest_profiles
from cartwake.operators.skew import skew_join, replicated_join
from cartwake.plans.outputs import daily_offers
from cartwake.workspace import materialize

# Placeholder names and addresses, lowercased and stripped of whitespace and punctuation.
_PLACEHOLDERS = (
    "",
    "anonymous",
    "guest",
    "na",
    "noaddress",
    "none",
    "null",
    "tbd",
    "unknown",
)
# Common postal abbreviations and their expansions.
_STREET_WORDS = {
    "apt": "apartment",
    "ave": "avenue",
    "blvd": "boulevard",
    "ct": "court",
    "dr": "drive",
    "ln": "lane",
    "rd": "road",
    "st": "street",
}
# Tuning parameters for blocking and partitioning. They do not affect results.
_KEY_DIGITS = 12
_SEGMENTS_PER_PIECE = 256
_MAX_UNCUT_BLOCK = 4096
_MAX_CARRIED_LETTERS = 128
_SIGNATURE = ("bits0", "bits1")

# Prefilter columns carried into the similarity join, and the aliases for its right side.
_OUTLINE = ("id", "length", "short_text", *_SIGNATURE)
_OTHER = {name: f"other_{name}" for name in (*_OUTLINE, "text", "before", "after")}

# Maps accented letters in the Latin-1 and Latin Extended-A blocks to their base letters.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x180))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def _shared_key_links(keys: DataFrame) -> DataFrame:
    """Link each ``user_id`` that shares a ``key`` to the smallest ``user_id`` with that key."""
    shared_keys = (
        keys.groupBy("key")
        .agg(*alias_columns(first_user=F.min("user_id"), last_user=F.max("user_id")))
        .where(col("first_user") != col("last_user"))
    )
    return skew_join(keys, shared_keys, ["key"]).select("user_id", "first_user")


def _cluster_accounts(links: DataFrame) -> DataFrame:
    """Return the ``cluster_id`` and ``cluster_size`` of each linked ``user_id``."""
    members = connected_components(links).toDF("user_id", "cluster_id")
    sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return skew_join(members, sizes, ["cluster_id"])


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Assign every account to a cluster, linking transitively by shared email or phone number."""
    records = customers.where(col("user_id").isNotNull())
    contacts = array_compact(
        array(normalize_email(col("user_email")), normalize_phone(col("phone_number")))
    )
    keys = records.select("user_id", explode(contacts).alias("key"))
    clusters = _cluster_accounts(_shared_key_links(keys))
    accounts = records.select("user_id").distinct().join(clusters, "user_id", "left")
    return accounts.select(
        "user_id",
        coalesce("cluster_id", "user_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def find_stacked_offers(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Find the days on which one person received multiple offers through different accounts.

    Accounts belong to the same person if they share an email address, or a phone number plus a
    name or address. A phone number alone is not enough, since it may belong to a switchboard.
    ``surplus_discount`` is the total discount minus the largest one, which a person would get anyway.
    """

    def build_phone_key(field: str) -> Column:
        value = nullif(lower(trim(field)), lit(""))
        return concat(normalize_phone(col("phone_number")), lit(f" {field} "), value)

    contacts = array(
        normalize_email(col("user_email")),
        build_phone_key("name"),
        build_phone_key("address"),
    )
    keys = customers.select("user_id", explode(contacts).alias("key")).dropna()
    clusters = _cluster_accounts(_shared_key_links(keys))
    cost = discount(col("total_cart_price"), col("price_bucket"))
    measures = alias_columns(
        offers=count("*"), surplus_discount=(F.sum(cost) - F.max(cost)).cast("double")
    )
    grouped_offers = (
        daily_offers(events)
        .join(clusters, "user_id")
        .groupBy("batch_date", "cluster_id")
    )
    return grouped_offers.agg(*measures).where(col("offers") > 1)


def _normalize_text(text: Column | str) -> Column:
    """Lowercase ``text``, strip accents and remove non-alphanumeric characters."""
    unaccented = translate(
        lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return regexp_replace(unaccented, r"[^\p{L}\p{N}]", "")


def _normalize_address(address: Column | str) -> Column:
    """Expand postal abbreviations, then apply :func:`_normalize_text`."""
    for abbreviation, word in _STREET_WORDS.items():
        address = regexp_replace(address, rf"(?iU)\b{abbreviation}\b", word)
    return _normalize_text(address)


def _edit_similarity(left: Column, right: Column) -> Column:
    """Return the normalized Levenshtein similarity, ``1 - distance / longer length``."""
    distance = when(left == right, 0).otherwise(levenshtein(left, right))
    return 1 - try_divide(distance, greatest(F.length(left), F.length(right)))


def _extract_digits(address: Column | str) -> Column:
    return regexp_replace(address, r"\D", "")


def _address_numbers_match(left: Column, right: Column) -> Column:
    """Check whether the digits of two addresses differ by at most one edit, or only in order."""
    left = _extract_digits(left)
    right = _extract_digits(right)
    is_permutation = sort_array(split(left, "")) == sort_array(split(right, ""))
    return (levenshtein(left, right, 1) >= 0) | is_permutation


def _number_blocking_keys(digits: Column) -> Column:
    """Build blocking keys so that addresses passing :func:`_address_numbers_match` share a key.

    If two strings are one edit apart, their prefixes are equal after at most one deletion in each.
    """
    prefix = F.left(digits, lit(_KEY_DIGITS))
    deletions = [overlay(prefix, lit(""), i + 1, 1) for i in range(_KEY_DIGITS)]
    sorted_digits = sort_array(split(digits, ""))
    return array_distinct(array(*map(xxhash64, [prefix, *deletions, sorted_digits])))


def _with_text_signature(texts: DataFrame) -> DataFrame:
    """Add ``length``, ``short_text`` (null for long texts) and a bitmap of hashed bigrams."""

    def build_signature_word(word_index: int) -> Column:
        def set_bit(acc: Column, position: Column) -> Column:
            mask = call_function("shiftleft", lit(1).cast("long"), position % 64)
            return when(
                shiftright(position, 6) == word_index, acc.bitwiseOR(mask)
            ).otherwise(acc)

        return aggregate("slots", lit(0).cast("long"), set_bit)

    chars = split("text", "")
    length = F.length("text")
    bit_positions = zip_with(
        chars,
        F.slice(chars, 2, length),
        lambda char, next_char: pmod(
            F.hash(char, next_char), lit(64 * len(_SIGNATURE))
        ),
    )
    signature_cols = {
        name: build_signature_word(i) for i, name in enumerate(_SIGNATURE)
    }
    text_cols = {
        "length": length,
        "short_text": when(length <= _MAX_CARRIED_LETTERS, texts.text),
    }
    return (
        texts.withColumn("slots", bit_positions)
        .withColumns(text_cols | signature_cols)
        .drop("slots")
    )


def _passes_similarity_prefilter(
    min_similarity: float, max_edit_ratio: float
) -> Column:
    """Build a predicate that keeps every similar pair, with the longer text on the left.

    It is exact for short texts. An edit changes at most two bigrams, so it clears at most two
    signature bits.
    """

    def count_missing_bits(prefix: str, other_prefix: str) -> Column:
        return sum(
            bit_count(col(prefix + name).bitwiseAND(bitwise_not(other_prefix + name)))
            for name in _SIGNATURE
        )

    length_diff = col("length") - col("other_length")
    max_edits = floor(col("length") * max_edit_ratio)
    similarity = _edit_similarity(col("short_text"), col("other_short_text"))
    return (
        length_diff.between(0, max_edits)
        & (count_missing_bits("", "other_") <= 2 * max_edits)
        & (count_missing_bits("other_", "") <= 2 * max_edits)
        & ((length_diff > 0) | (col("id") < col("other_id")))
        & coalesce(similarity >= min_similarity, lit(True))
    )


def _materialize_segment_keys(parts: DataFrame, *columns: str) -> DataFrame:
    segment = F.slice("letters", col("before") + 1, col("width"))
    suffix_length = size("letters") - col("before") - col("width")
    segment_cols = alias_columns(key=xxhash64("block", segment), after=suffix_length)
    return materialize(parts.select(*_OUTLINE, "before", *segment_cols, *columns))


def _split_into_segments(texts: DataFrame, max_edit_ratio: float) -> DataFrame:
    """Split each text evenly into ``edits + 1`` segments, where ``edits`` is its edit budget."""
    length = size("letters").cast("long")
    segment_index = col("number")
    start, end = (
        floor(n * length / (col("edits") + 1))
        for n in (segment_index, segment_index + 1)
    )
    segments = (
        texts.withColumn("letters", split("text", ""))
        .withColumn("edits", floor(length * max_edit_ratio))
        .withColumn("number", explode(sequence(lit(0), "edits")))
    )
    return _materialize_segment_keys(
        segments.withColumns({"before": start, "width": end - start}), "number", "edits"
    )


def _candidate_substrings(texts: DataFrame, max_edit_ratio: float) -> DataFrame:
    """Generate all substrings whose width could match a segment of a text at least as long."""
    length = size("letters")
    min_width = floor(length / (length * max_edit_ratio + 1))
    max_width = least(length, lit(math.ceil(1 / max_edit_ratio)))
    return _materialize_segment_keys(
        texts.withColumn("letters", split("text", ""))
        .withColumn("width", explode(sequence(min_width, max_width)))
        .withColumn("before", explode(sequence(lit(0), length - col("width"))))
    )


def _join_on_segments(
    probes: DataFrame, indexed: DataFrame, max_edit_ratio: float
) -> DataFrame:
    """Return pairs in a block where the ``indexed`` text contains a segment of the probe text.

    If a text with at most k edits is split into k + 1 segments, some segment is unchanged and has
    no more edits than segments on either side (Pass-Join; Li et al., 2011), so no match is missed.
    Frequent segments are salted across tasks to avoid skew.
    """
    segments = _split_into_segments(probes, max_edit_ratio)
    substrings = _candidate_substrings(indexed, max_edit_ratio).withColumnsRenamed(
        _OTHER
    )
    num_salts = ceil(count("*") / _SEGMENTS_PER_PIECE).alias("pieces")
    hot_keys = materialize(segments.groupBy("key").agg(num_salts).where("pieces > 1"))
    sides = [
        skew_join(side, hot_keys, ["key"], "left") for side in (segments, substrings)
    ]
    joined = replicated_join(*sides, ["key"], coalesce("pieces", lit(1)), "id")
    prefix_diff, suffix_diff = (
        F.abs(col(name) - col(_OTHER[name])) for name in ("before", "after")
    )
    return joined.where(
        (prefix_diff <= col("number")) & (suffix_diff <= col("edits") - col("number"))
    )


def _find_similar_texts(
    texts: DataFrame, probes: DataFrame, indexed: DataFrame, min_similarity: float
) -> DataFrame:
    """Return similar pairs sharing a block, as ``id``, ``text``, ``other_id`` and ``other_text``.

    ``texts`` has ``id`` and ``text``. ``probes`` has a text's prefilter columns for each ``block``
    to search for texts of equal or shorter length. ``indexed`` has them for each block in which
    the text can be found.

    Small blocks compare all pairs, which is cheaper than shuffling their segments. Only oversized
    blocks use the segment join. Candidates are filtered in the join, before any pair is shuffled.
    """
    # The epsilon prevents rounding from dropping pairs that lie exactly on the threshold.
    max_edit_ratio = min(max(1 - min_similarity, 0), 1) + 1e-9
    is_candidate = _passes_similarity_prefilter(min_similarity, max_edit_ratio)
    large_blocks = materialize(
        probes.groupBy("block").count().where(col("count") > _MAX_UNCUT_BLOCK)
    )
    left, right = (
        side.select("block", *_OUTLINE)
        .join(broadcast(large_blocks), "block", "anti")
        .hint("merge")
        for side in (probes, indexed)
    )
    joined = left.join(right.withColumnsRenamed(_OTHER), "block")
    pairs = joined.where(is_candidate).select("id", "other_id")
    if not large_blocks.isEmpty():
        sides = [
            side.join(broadcast(large_blocks), "block", "semi")
            for side in (probes, indexed)
        ]
        joined = _join_on_segments(*sides, max_edit_ratio)
        pairs = pairs.union(joined.where(is_candidate).select("id", "other_id"))

    texts = texts.select("id", "text")
    pairs = skew_join(pairs.distinct(), texts, ["id"])
    pairs = skew_join(pairs, texts.withColumnsRenamed(_OTHER), ["other_id"])
    return pairs.where(
        _edit_similarity(col("text"), col("other_text")) >= min_similarity
    )


def _find_similar_addresses(records: DataFrame, min_similarity: float) -> DataFrame:
    """Map each address ID (``place``) to its ``block`` values: itself and all matching addresses."""
    addresses = records.select("place", "address").distinct().toDF("id", "text")
    addresses = materialize(_with_text_signature(addresses))
    blocked = addresses.withColumn("digits", _extract_digits("text")).select(
        *addresses.columns, explode(_number_blocking_keys(col("digits"))).alias("block")
    )
    pairs = _find_similar_texts(addresses, blocked, blocked, min_similarity)
    pairs = pairs.where(_address_numbers_match(col("text"), col("other_text")))
    pairs = materialize(pairs.select("id", "other_id"))
    symmetric_pairs = pairs.union(pairs.select("other_id", "id")).distinct()
    return symmetric_pairs.union(addresses.select("id", "id")).toDF("place", "block")


def _fuzzy_links(
    customers: DataFrame, min_name_similarity: float, min_address_similarity: float
) -> DataFrame:
    name, address = col("name"), col("address")
    normalized_cols = alias_columns(
        name=_normalize_text(name), address=_normalize_address(address)
    )
    records = materialize(customers.select("user_id", *normalized_cols)).dropna()
    records = records.where(~name.isin(*_PLACEHOLDERS) & ~address.isin(*_PLACEHOLDERS))
    records = records.withColumn("key", row_digest("name", "address"))
    # Deduplicate on normalized name and address, so only one account per group is compared.
    group_cols = alias_columns(id=col("key"), text=name, place=row_digest("address"))
    grouped = records.groupBy(address, *group_cols)
    deduplicated = materialize(grouped.agg(F.min("user_id").alias("user_id")))

    probes = skew_join(
        deduplicated,
        _find_similar_addresses(deduplicated, min_address_similarity),
        ["place"],
    )
    shared_blocks = probes.groupBy("block").count().where("count > 1")
    probes = skew_join(
        probes.drop("address", "user_id"), shared_blocks, ["block"], "left_semi"
    )
    probes = materialize(_with_text_signature(probes))
    indexed = probes.where("block = place")
    matches = _find_similar_texts(deduplicated, probes, indexed, min_name_similarity)
    accounts = deduplicated.select("id", "user_id")
    matches = skew_join(matches, accounts, ["id"])
    matches = skew_join(matches, accounts.toDF("other_id", "other_user"), ["other_id"])
    return _shared_key_links(records).union(matches.select("user_id", "other_user"))


def find_fuzzy_matches(
    customers: DataFrame,
    min_name_similarity: float = 0.7,
    min_address_similarity: float = 0.8,
) -> DataFrame:
    """Find accounts that match another on name and address, allowing for typos and abbreviations.

    Records with a placeholder in either field are excluded. Two records match if both fields meet
    their similarity thresholds and the address numbers match. Historical records are included and
    matching is transitive, so differences may accumulate within a cluster. Each matched account is
    returned with its ``person_id`` (the person's smallest ``user_id``) and, for manual review,
    evidence comparing its current profile with that account's.
    """
    links = _fuzzy_links(customers, min_name_similarity, min_address_similarity)
    fields = ["name", "address", "user_email", "phone_number"]
    profiles = latest_profiles(customers, *fields)
    canonical = profiles.select(
        col("user_id").alias("cluster_id"), struct(*fields).alias("first")
    )
    matched = skew_join(
        _cluster_accounts(links).join(profiles, "user_id"), canonical, ["cluster_id"]
    )
    same_email = normalize_email(col("user_email")) == normalize_email(
        col("first.user_email")
    )
    same_phone = normalize_phone(col("phone_number")) == normalize_phone(
        col("first.phone_number")
    )
    evidence_cols = alias_columns(
        name_similarity=_edit_similarity(*map(_normalize_text, ["name", "first.name"])),
        address_similarity=_edit_similarity(
            *map(_normalize_address, ["address", "first.address"])
        ),
        same_contact=null_as_false(same_email | same_phone),
    )
    person_cols = alias_columns(
        person_id=col("cluster_id"), person_accounts=col("cluster_size")
    )
    return matched.select("user_id", *person_cols, "name", "address", *evidence_cols)
