"""Helpers for comparing Spark results with DuckDB and brute-force reference implementations."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lanternway.queries.statements import statement
from lanternway.sources.landing import SCHEMAS


def compute_expected_table(statement_name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the landing tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in SCHEMAS:
                connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement(statement_name)).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: Sequence) -> list[str]:
        return [
            f"{value + 0.0:.6f}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def reference_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node in `edges` to the smallest node in its component using label propagation."""
    edges = list(edges)
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def iter_plan_nodes(df: DataFrame) -> Iterator:
    """Run a query and yield the nodes of its final physical plan, with metrics populated."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows a query reads from Parquet files."""
    scans = (
        node
        for node in iter_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def sum_shuffle_metric(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Sum a metric (records written by default) across a query's shuffle exchanges."""
    exchanges = (node for node in iter_plan_nodes(df) if node.nodeName() == "Exchange")
    return sum(exchange.metrics().apply(metric).value() for exchange in exchanges)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
