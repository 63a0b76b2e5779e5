"""Mining jobs exposed as named queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.mining import identity, journeys
from cartwake.sources.tables import activity, customers


def frequent_abandonment_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of actions and errors that occur in at least 1% of abandoned-cart sessions."""
    return journeys.abandonment_paths(activity(spark, data_dir))


def product_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank over transitions between consecutive cart adds."""
    return journeys.product_flow_rank(activity(spark, data_dir))


def conversion_chance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a session converts after each kind of event or error."""
    return journeys.conversion_probabilities(activity(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by shared email addresses or phone numbers."""
    return identity.identity_clusters(customers(spark, data_dir))


def offers_to_linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people with multiple offers in a day across linked accounts, and the excess cost."""
    return identity.find_stacked_offers(
        activity(spark, data_dir), customers(spark, data_dir)
    )


def fuzzy_customer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that belong to the same person by fuzzy matching on name and address."""
    return identity.find_fuzzy_matches(customers(spark, data_dir))
