"""Compare Spark results with reference SQL run by DuckDB over the same tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over views of the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11)
    return found == wanted and type(found) is type(wanted)


def assert_same_rows(found: list, wanted: list) -> None:
    """Assert that both lists contain the same rows, including duplicates, in any order."""
    found, wanted = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (found, wanted)
    )
    for left, right in zip(found, wanted, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(found) == len(wanted), f"{len(found)} rows instead of {len(wanted)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns and rows as the output of ``sql``."""
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert result.columns == expected_columns
    assert_same_rows(result.collect(), expected_rows)
