"""Cart abandonment analytics on Spark: identify abandoned carts and target recovery offers."""
