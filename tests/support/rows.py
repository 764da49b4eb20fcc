"""Convert and compare rows as plain dictionaries, with timestamps in epoch microseconds."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MICROS_PER_SECOND = 1_000_000


def from_arrow(table):
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names).to_pylist()


def from_spark(df):
    return from_arrow(df.toArrow())


def from_table(data_dir, name):
    return from_arrow(pq.read_table(f"{data_dir}/{name}.parquet"))


def from_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return from_arrow(pa.table(connection.sql(sql)))


def to_spark(spark, schema, rows):
    """Create a DataFrame from tuples or dictionaries."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema))


def collect_sorted_tuples(df, *columns):
    """Collect the given columns of a DataFrame as a sorted list of tuples."""
    rows = [tuple(row[name] for name in columns) for row in from_spark(df)]
    return sorted(rows, key=_sort_key)


def index_by_key(rows, *key_columns):
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def assert_same_rows(actual, expected):
    """Assert that the columns and rows match, including duplicates and ignoring row order."""
    assert len(actual) == len(expected)
    if expected:
        assert list(actual[0]) == list(expected[0])
    sorted_rows = (
        sorted((tuple(row.values()) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(*sorted_rows):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
