"""Report tests on small cases with hand-calculated results. All customer data is synthetic."""

from cartwake.mining.identity import find_stacked_offers
from cartwake.quality.delivery import offers_changed_by_duplicates
from cartwake.reports import abandonment, assortment, promotions, tuning
from tests.shop import (
    DAY,
    cart,
    checkout,
    customer,
    make_customers_df,
    make_event,
    make_events_df,
    on_day,
    collect_sorted_rows,
)

MEMBERS_SCHEMA = "user_id string, region string, is_holdout boolean"


def test_product_is_recovered_only_if_in_cart_at_checkout(spark):
    minutes_per_day = 24 * 60
    events = [
        cart(0, "pays", product="kept"),
        checkout(minutes_per_day, "pays", **on_day(1)),
        cart(0, "removes", product="dropped"),
        cart(minutes_per_day, "removes", product="dropped", **on_day(1)),
        cart(
            minutes_per_day + 1,
            "removes",
            "remove",
            product="dropped",
            quantity=0,
            **on_day(1),
        ),
        checkout(minutes_per_day + 2, "removes", **on_day(1)),
        cart(0, "too late", product="kept"),
        checkout(8 * minutes_per_day, "too late", **on_day(8)),
    ]
    actual = collect_sorted_rows(
        assortment.product_recovery(make_events_df(spark, events))
    )
    assert actual == [("dropped", 1, 0, 0.0, None), ("kept", 2, 1, 0.5, 1.0)]


def test_shared_phone_number_alone_does_not_link_accounts(spark):
    shared_phone = {"phone_number": "555-0100"}
    customers = [
        customer("a1", name="Ann Test", user_email="ann@example.com"),
        customer("a2", name="A. Test", user_email=" ANN@example.com"),
        customer("b1", name="Bo Sample", **shared_phone),
        customer("b2", name="bo sample", **shared_phone),
        customer("colleague", name="Cy Other", **shared_phone),
    ]
    events = [cart(0, row["user_id"]) for row in customers[1:]] + [
        cart(0, "a1", price="200.00")
    ]
    result_df = find_stacked_offers(
        make_events_df(spark, events), make_customers_df(spark, customers)
    )
    assert collect_sorted_rows(result_df) == [(DAY, "a1", 2, 2.0), (DAY, "b1", 2, 2.0)]


def test_uplift_is_measured_from_first_eligible_cart(spark):
    events = [
        cart(0, "never eligible", quantity=1),
        cart(0, "offered", quantity=1),
        cart(0, "offered", **on_day(1)),
        checkout(0, "offered", **on_day(8)),
        cart(0, "control"),
    ]
    members = [
        ("never eligible", "EU", False),
        ("offered", "EU", False),
        ("control", "EU", True),
    ]
    result_df = tuning.uplift(
        make_events_df(spark, events), spark.createDataFrame(members, MEMBERS_SCHEMA)
    )
    assert result_df.where("is_overall").first()[2:7] == (1, 1, 1.0, 0.0, 1.0)


def test_send_list_can_exclude_holdout_group(spark):
    events_df = make_events_df(spark, [cart(0, user) for user in "ab"])
    customers_df = make_customers_df(
        spark, [customer(u, user_email=f"{u}@example.com") for u in "ab"]
    )
    holdout_df = spark.createDataFrame(
        [("a", "EU", True), ("b", "EU", False)], MEMBERS_SCHEMA
    )
    assert collect_sorted_rows(
        promotions.send_list(events_df, customers_df), "user_id"
    ) == [("a",), ("b",)]
    assert collect_sorted_rows(
        promotions.send_list(events_df, customers_df, holdout=holdout_df), "user_id"
    ) == [("b",)]


def test_bucket_limit_sweep_changes_cost_of_reassigned_carts(spark):
    events_df = make_events_df(
        spark, [cart(0, "a", price="60.00"), cart(0, "b", price="150.00")]
    )
    assert collect_sorted_rows(
        tuning.sweep_bucket_limit(events_df, [50, 100, 150])
    ) == [
        (50, 0, 2, 21.0, 3.0),
        (100, 1, 1, 18.0, 0.0),
        (150, 2, 0, 10.5, -7.5),
    ]


def test_reminder_is_unnecessary_if_user_returns_within_one_hour(spark):
    events = [cart(0, "gone"), cart(0, "back"), cart(30, "back"), checkout(130, "back")]
    assert collect_sorted_rows(
        tuning.sweep_reminder_delay(make_events_df(spark, events), [5, 30, 60])
    ) == [
        (5, 3, 1, 1 / 3),
        (30, 2, 0, 0.0),
        (60, 2, 1, 0.5),
    ]


def test_cart_adds_are_bucketed_by_unit_price(spark):
    events = [
        cart(0, "a", price="25.00"),
        checkout(1, "a"),
        cart(2, "a", price="49.99"),
    ]
    events += [cart(3, "a", price="24.99", quantity=1), cart(4, "a", status="failed")]
    result_df = assortment.by_category_and_price(make_events_df(spark, events)).drop(
        "category"
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 1.0, 24.99),
        (25, 2, 1, 0.5, 99.98),
    ]


def test_substitute_is_next_different_product_within_ten_minutes(spark):
    out_of_stock = {"status": "failed", "failure_reason": "out_of_stock"}
    events = [
        *(
            cart(0, "a", "remove"),
            cart(10, "a", product="p2"),
            cart(10, "a", product="p3"),
        ),
        *(cart(0, "b", **out_of_stock), cart(1, "b", product="p2")),
        *(cart(0, "too late", "remove"), cart(11, "too late", product="p3")),
        *(cart(0, "same again", "remove"), cart(1, "same again")),
    ]
    assert collect_sorted_rows(
        assortment.find_substitutes(make_events_df(spark, events))
    ) == [("p1", "p2", 2, 1, 1)]


def test_duplicate_events_inflate_one_offer_and_create_another(spark):
    duplicate_events = [cart(0, "a", price="60.00"), cart(0, "b", quantity=1)] * 2
    assert collect_sorted_rows(
        offers_changed_by_duplicates(
            make_events_df(spark, [*duplicate_events, cart(0, "c")])
        )
    ) == [
        (DAY, "a", "Bucket10", "Bucket5", 9.0),
        (DAY, "b", "Bucket5", "Not_Eligible", 4.0),
    ]


def test_region_with_only_logins_is_reported_with_zeros(spark):
    events_df = make_events_df(spark, [cart(0, "a"), make_event(0, "b", "login")])
    customers_df = make_customers_df(
        spark, [customer("a", region="EU"), customer("b", region="US")]
    )
    actual = collect_sorted_rows(abandonment.by_region(events_df, customers_df))
    assert actual == [("EU", 1, 2, 40.0, 0, 1), ("US", 0, 0, 0.0, 0, 2)]
