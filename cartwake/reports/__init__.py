"""Reports on abandonment, products, promotions, sessions, incidents and customers.

Window functions here run only on data already aggregated to one row per day, hour or label, so
their input does not grow with traffic. Event-level ordering is handled by
:mod:`cartwake.operators.ordered`.
"""
