"""Reusable DataFrame operators for applying cart rules and handling data skew."""
