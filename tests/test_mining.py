"""Test the mining jobs against brute-force results. All names and addresses are synthetic."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from cartwake.mining import chains, graphs, identity, journeys
from cartwake.sources import tables
from cartwake.workspace import create_local_df, materialize
from tests.shop import (
    at,
    cart,
    checkout,
    customer,
    make_customers_df,
    make_events_df,
    get_final_plan,
    jobs_counted,
    read_table,
    collect_sorted_rows,
    work_measured,
)


def group_by_session(events):
    sessions = defaultdict(list)
    valid_events = [
        row for row in events if row["event_ts"] and row["session_id"] is not None
    ]
    for row in sorted(
        valid_events, key=lambda row: (row["event_ts"], row["event_seq"])
    ):
        sessions[row["session_id"]].append(row)
    return sessions.values()


def is_successful(row, activity_type):
    return (row["activity_type"], row["status"]) == (activity_type, "success")


def random_baskets(spark, num_large, large_size):
    rng = random.Random(num_large)
    catalog = [f"p{i:02}" for i in range(40)]
    sizes = [large_size] * num_large + [rng.randint(1, 5) for _ in range(60)]
    baskets = [
        sorted(rng.sample(catalog[: 20 if size < 6 else 40], size)) for size in sizes
    ]
    rows = [
        (str(basket_id), item)
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    return baskets, spark.createDataFrame(rows, "basket string, product_id string")


@pytest.mark.parametrize("long_session", [4, 1000])
def test_frequent_paths_are_exact_when_sessions_are_shortened(spark, long_session):
    rng = random.Random(0)
    lengths = [300, 90, *[rng.randint(1, 14) for _ in range(18)]]
    sessions = [rng.choices("abcde", [60, 25, 8, 2, 1], k=length) for length in lengths]

    def contains_subsequence(session, path):
        remaining_steps = iter(session)
        return all(step in remaining_steps for step in path)

    paths = [
        list(path) for length in (2, 3, 4) for path in product("abcde", repeat=length)
    ]
    counts = [
        (path, sum(contains_subsequence(session, path) for session in sessions))
        for path in paths
    ]
    rows = [
        (str(session_id), at(pos // 3), 1000 * session_id + pos, step)
        for session_id, session in enumerate(sessions)
        for pos, step in enumerate(session)
    ]
    schema = "session_id string, event_ts timestamp_ntz, event_seq long, step string"
    steps_df = spark.createDataFrame(rows, schema)
    result_df = journeys.frequent_paths(steps_df, Fraction(1, 10), 4, long_session)
    assert collect_sorted_rows(result_df, "steps", "sessions") == sorted(
        row for row in counts if row[1] >= 2
    )


def test_product_rank_matches_exact_pagerank_within_tolerance(spark, odd_dir):
    rows = read_table(odd_dir, "cart_activity")
    edge_cases = [
        ("alone", "lonely"),
        ("x", "p1"),
        ("x", "dead end"),
        *zip("yyy", "aba", strict=True),
    ]
    for i, (user, item) in enumerate(reversed(edge_cases)):
        rows.append(cart(0, user, product=item, event_seq=-i))
    cart_adds = [
        row
        for row in rows
        if is_successful(row, "cart-add") and row["product_id"] is not None
    ]
    walks = [
        [row["product_id"] for row in session]
        for session in group_by_session(cart_adds)
    ]
    nodes = sorted({item for walk in walks for item in walk})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target in (edge for walk in walks for edge in pairwise(walk)):
        weights[nodes.index(source), nodes.index(target)] += source != target
    adjusted_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    coefficients = (
        np.eye(len(nodes))
        - 0.85 * (adjusted_weights / adjusted_weights.sum(axis=1, keepdims=True)).T
    )
    expected = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))

    actual = collect_sorted_rows(
        journeys.product_flow_rank(make_events_df(spark, rows))
    )
    degrees = zip(nodes, weights.sum(0), weights.sum(1), strict=True)
    assert [row[:3] for row in actual] == list(degrees)
    assert [row[3] for row in actual] == pytest.approx(expected, rel=1e-3)
    assert sum(row[3] for row in actual) == pytest.approx(1)


def test_partitioned_pagerank_handles_hub_with_mostly_dangling_targets(
    spark, as_if_large
):
    num_leaves, num_backlinks = 300, 30
    edges = [(0, leaf, 1) for leaf in range(1, num_leaves + 1)]
    edges += [(leaf, 0, 1) for leaf in range(1, num_backlinks + 1)]
    edges_df = spark.createDataFrame(edges, "source int, target int, weight long")
    hub_score = (1 + 0.85 * num_backlinks) / (1 - 0.85**2 * num_backlinks / num_leaves)
    expected = np.array([hub_score, *[1 + 0.85 * hub_score / num_leaves] * num_leaves])
    result_df = graphs.page_rank(edges_df, edges_df.selectExpr("source AS node"))
    scores = [score for _, score in collect_sorted_rows(result_df, "node", "score")]
    assert scores == pytest.approx(expected / expected.sum(), rel=1e-3)


def test_conversion_probabilities_match_iterative_solution(spark, odd_dir, as_if_large):
    transitions = defaultdict(Counter)
    for session in group_by_session(read_table(odd_dir, "cart_activity")):
        states = [
            (row["activity_type"], row["status"], row["failure_reason"])
            for row in session
        ]
        checkout_positions = [
            pos for pos, row in enumerate(session) if is_successful(row, "checkout")
        ]
        journey = (
            [*states[: checkout_positions[0]], "won"]
            if checkout_positions
            else [*states, "lost"]
        )
        for state, next_state in pairwise(journey):
            transitions[state][next_state] += 1
    win_prob = defaultdict(float, won=1.0)
    for _ in range(400):
        for state, counts in transitions.items():
            win_prob[state] = (
                sum(win_prob[target] * count for target, count in counts.items())
                / counts.total()
            )

    actual = journeys.conversion_probabilities(
        tables.activity(spark, odd_dir)
    ).collect()
    assert {row[:3]: row[3:] for row in actual} == {
        state: pytest.approx(
            (counts.total(), counts["won"] / counts.total(), win_prob[state])
        )
        for state, counts in transitions.items()
    }


def test_conversion_probabilities_sort_events_once(spark, monkeypatch):
    def materialize_spy(df):
        plans.append(get_final_plan(df))
        return materialize(df)

    plans = []
    monkeypatch.setattr(journeys, "materialize", materialize_spy)
    converted = [cart(0, "a"), checkout(1, "a"), cart(2, "a"), checkout(3, "a")]
    sessions = {
        "won": converted,
        "lost": [cart(0, "b"), cart(1, "b")],
        "at once": [checkout(0, "c")],
    }
    events = [
        row | {"session_id": name} for name, rows in sessions.items() for row in rows
    ]
    (actual,) = journeys.conversion_probabilities(
        make_events_df(spark, events)
    ).collect()
    assert actual[:4] == ("cart-add", "success", None, 3)
    assert actual[4:] == pytest.approx((1 / 3, 1 / 2))
    assert "".join(plans).count("Sort [session_id") == 1


@pytest.mark.parametrize("hubs", [0, 1, 256])
def test_non_converting_states_have_zero_probability_in_any_elimination_order(
    spark, hubs
):
    transitions = [
        ("start", "loop", 0.5),
        ("start", "hopeless", 0.5),
        ("loop", "loop", 0.96),
        ("loop", chains.WON, 0.03),
        ("loop", chains.LOST, 0.0099),
        ("loop", "start", 0.0001),
        ("hopeless", "hopeless", 0.9),
        ("hopeless", chains.LOST, 0.1),
    ]
    chain_df = spark.createDataFrame(
        transitions, "state string, next_state string, chance double"
    )
    actual = dict(chains.compute_win_probabilities(chain_df, hubs).collect())
    loop_prob = 0.03 / (0.04 - 0.00005)
    assert actual == pytest.approx(
        {"start": loop_prob / 2, "loop": loop_prob, "hopeless": 0}, 1e-9
    )
    assert actual["hopeless"] == 0


def test_large_chain_with_slowly_absorbed_cycle_runs_few_jobs(spark):
    transitions = [("ping", "pong", 1 - 1e-5), ("ping", chains.WON, 1e-5)]
    transitions += [
        ("pong", "ping", 1 - 3e-5),
        ("pong", "hub", 3e-5),
        ("hub", chains.LOST, 0.4),
    ]
    transitions += [("hub", f"error {n}", 0.001) for n in range(600)]
    transitions += [
        (f"error {n}", "hub" if n % 2 else chains.LOST, 1.0) for n in range(600)
    ]
    chain_df = spark.createDataFrame(
        transitions, "state string, next_state string, chance double"
    )
    with jobs_counted(spark) as jobs:
        actual = dict(chains.compute_win_probabilities(chain_df).collect())
    ping_prob = 1e-5 / (1 - (1 - 1e-5) * (1 - 3e-5))
    assert [actual.pop("ping"), actual.pop("pong")] == pytest.approx(
        [ping_prob, ping_prob * 0.99997]
    )
    assert list(actual.values()) == [0] * 601
    assert len(jobs) < 60


def test_connected_components_on_chain_star_and_ring(spark):
    node_ids = random.Random(0).sample(range(1000), 700)
    chain = node_ids[:400]
    star = node_ids[400:690]
    ring = node_ids[690:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*ring, ring[0]]),
    ]
    result_df = graphs.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )
    components = chain, star, ring
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(nodes)) for nodes in components for node in nodes
    )


def test_fuzzy_matching_allows_one_typo_per_field_and_is_transitive(spark):
    base_address = "12 Example Road, Testville 00001"
    long_prefix = "Example Wing, " * 200
    people = {
        "a1": ("Renée Sample", base_address),
        "a2": ("RENEE SAMPLE", "12 example road\nTestville 00001"),
        "a3": ("Renee Smaple", "12 Example Rod, Testville 00001"),
        "a4": ("Rene Smaple", "12 Example Rod, Testvile 00001"),
        "flatmate": ("Other Sample", base_address),
        "namesake": ("Renée Sample", "98 Other Lane, Elsewhere 00002"),
        "b1": ("テストユーザー", long_prefix + "Door 1"),
        "b2": ("テスユトーザー", long_prefix + "Dor 1"),
        "next door": ("テストユーザー", long_prefix + "Gate 27"),
        "short1": ("Al", base_address),
        "short2": ("Ali", base_address),
        **{f"blank{n}": ("", base_address) for n in range(2)},
        **{f"unknown{n}": ("No Address", "n/a") for n in range(2)},
        "null": (None, None),
        None: ("Renée Sample", base_address),
    }
    records = [
        customer(user, name=name, address=address)
        for user, (name, address) in people.items()
    ]
    matches_df = identity.find_fuzzy_matches(
        make_customers_df(spark, records + records[4:6])
    )
    assert collect_sorted_rows(
        matches_df, "user_id", "person_id", "person_accounts"
    ) == [
        *[(f"a{n}", "a1", 4) for n in (1, 2, 3, 4)],
        *[(f"b{n}", "b1", 2) for n in (1, 2)],
    ]
    evidence = collect_sorted_rows(
        matches_df, "user_id", "name_similarity", "address_similarity", "same_contact"
    )
    assert evidence[1:3] == [
        ("a2", 1.0, 1.0, False),
        ("a3", 1 - 2 / 11, 1 - 1 / 27, False),
    ]


def test_fuzzy_matching_handles_short_fields_abbreviations_and_multiple_typos(spark):
    pairs = [
        (("Maria Lopez", "1 Elm St"), ("Maria Lopez", "1 Elm St")),
        (("Li Na", "5 Oak Rd"), ("Li Ma", "5 Oak Rd")),
        (("Sam Test", "77 Station Street"), ("Sam Test", "77 Station St")),
        (("Kim Sample", "Orchard Avenue"), ("Kim Sample", "Orchrd Avenu")),
    ]
    records = [
        customer(f"{i}{suffix}", name=name, address=address)
        for i, pair in enumerate(pairs)
        for suffix, (name, address) in zip("ab", pair, strict=True)
    ]
    records.append(
        customer("other house", name="Sam Test", address="305 Station Street")
    )
    actual = collect_sorted_rows(
        identity.find_fuzzy_matches(make_customers_df(spark, records)),
        "user_id",
        "person_id",
    )
    assert actual == [(f"{i}{suffix}", f"{i}a") for i in range(4) for suffix in "ab"]


def test_fuzzy_matching_tolerates_typo_anywhere_in_long_address(spark):
    rng = random.Random(0)
    typos = {
        "dropped": lambda text, pos: text[:pos] + text[pos + 1 :],
        "added": lambda text, pos: text[: pos + 1] + "0" + text[pos + 1 :],
        "changed": lambda text, pos: text[:pos] + "0" + text[pos + 1 :],
        "swapped": lambda text, pos: text[: pos - 1]
        + text[pos]
        + text[pos - 1]
        + text[pos + 1 :],
    }
    records = []
    for (typo_type, apply_typo), pos in product(typos.items(), [1, 255, 256, 257, 511]):
        base_address = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=512))
        for suffix, address in enumerate([base_address, apply_typo(base_address, pos)]):
            records.append(
                customer(
                    f"{typo_type} {pos} {suffix}", name="Test Person", address=address
                )
            )
    matches_df = identity.find_fuzzy_matches(make_customers_df(spark, records))
    assert collect_sorted_rows(matches_df, "user_id", "person_id") == sorted(
        (row["user_id"], row["user_id"][:-1] + "0") for row in records
    )


def test_fuzzy_matching_handles_shared_names_and_multiple_name_typos(spark):
    people = {
        "a1": ("Maria Lopez", "12 Orchard Avenue"),
        "a2": ("Maria Lopez", "13 Orchard Avenu"),
        "namesake1": ("Maria Lopez", "12 Pine Street"),
        "namesake2": ("Maria Lopez", "130 Elm Street"),
        "b1": ("Jonathan Sample", "7 Example Road"),
        "b2": ("Jonatan Sampel", "7 Example Road"),
    }
    records = [
        customer(user, name=name, address=address)
        for user, (name, address) in people.items()
    ]
    actual = collect_sorted_rows(
        identity.find_fuzzy_matches(make_customers_df(spark, records)),
        "user_id",
        "person_id",
    )
    assert actual == [("a1", "a1"), ("a2", "a1"), ("b1", "b1"), ("b2", "b1")]


@cache
def edits_between(own, other):
    row = range(len(other) + 1)
    for i, char in enumerate(own, 1):
        prev_row, row = row, [i]
        for j, other_char in enumerate(other):
            row.append(
                min(
                    row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char != other_char)
                )
            )
    return row[-1]


@pytest.mark.parametrize("limits", [(0.7, 0.8), (0.0, 0.55), (1.0, 0.9)])
def test_fuzzy_links_are_those_of_comparing_all_pairs(
    spark, as_if_large, monkeypatch, limits
):
    monkeypatch.setattr(identity, "_SEGMENTS_PER_PIECE", 16, raising=False)
    rng = random.Random(0)

    def add_typos(text):
        for _ in range(rng.randrange(min(5, len(text)))):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(["", *"xy1𠮷"]) + text[pos + rng.randrange(2) :]
            )
        return text

    def is_match(own, other):
        a, b = ("".join(filter(str.isdigit, address)) for _, address in (own, other))
        return (edits_between(a, b) <= 1 or sorted(a) == sorted(b)) and all(
            1 - edits_between(x, y) / max(len(x), len(y)) >= threshold
            for x, y, threshold in zip(own, other, limits, strict=True)
        )

    names = ["marialopez"] * 4 + ["q", "lima", "alexandrasampleton"]
    addresses = [
        "12orchardavenue",
        "21orchardavenue",
        "12pinestreet",
        "oldmill",
        "5oak",
        "z",
    ]
    addresses.append("box314159265358979testville")
    people = sorted(
        {
            tuple(add_typos(rng.choice(values)) for values in (names, addresses))
            for _ in range(500)
        }
    )
    users = {f"u{i:03}": person for i, person in enumerate(people)}
    records = [
        customer(user, name=name, address=address)
        for user, (name, address) in users.items()
    ]
    links = identity._fuzzy_links(make_customers_df(spark, records), *limits).collect()
    expected = {
        (a, b) for a, b in combinations(users, 2) if is_match(users[a], users[b])
    }
    assert expected and {tuple(sorted(link)) for link in links} == expected


@pytest.mark.parametrize(
    ("limits", "uncut"), [((0.7, 0.8), 20), ((0.0, 0.55), 1), ((1.0, 0.9), 1)]
)
def test_oversized_blocks_and_long_strings_preserve_all_links(
    spark, as_if_large, monkeypatch, limits, uncut
):
    monkeypatch.setattr(identity, "_MAX_UNCUT_BLOCK", uncut)
    monkeypatch.setattr(identity, "_MAX_CARRIED_LETTERS", 14)
    test_fuzzy_links_are_those_of_comparing_all_pairs(
        spark, as_if_large, monkeypatch, limits
    )


def test_addresses_sharing_only_digits_and_one_word_avoid_pairwise_shuffle(spark):
    rng = random.Random(0)

    def random_word():
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))

    addresses = [
        f"{''.join(rng.sample('123', 3))} {random_word()} Boulevard {random_word()}"
        for _ in range(1000)
    ]
    records = [
        customer(f"u{i}", name="Test Person", address=address)
        for i, address in enumerate([*addresses, addresses[0] + "x"])
    ]
    with work_measured(spark) as metrics:
        actual = collect_sorted_rows(
            identity.find_fuzzy_matches(make_customers_df(spark, records)), "user_id"
        )
    assert actual == [("u0",), ("u1000",)]
    assert 0 < metrics.rows < 40 * len(records)
