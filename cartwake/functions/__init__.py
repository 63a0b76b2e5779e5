"""Reusable column expressions shared by operators and reports."""
