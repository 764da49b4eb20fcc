"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from botsieve.sources.text_files import FILE_STREAM_OPTIONS

SCHEMAS = {
    "ad_events": """
        event_id BIGINT, ip STRING, ts TIMESTAMP, category_id INT, event_type STRING,
        arrival_ts TIMESTAMP
    """,
    "topic_records": """
        partition_id BIGINT, record_offset BIGINT, arrival_ts TIMESTAMP, payload BINARY
    """,
    "log_lines": "file_id BIGINT, line_no BIGINT, line_text STRING",
    "block_writes": """
        write_id BIGINT, ip STRING, request_count INT, click_view_ratio FLOAT,
        categories_count INT, blocked_at TIMESTAMP, detector STRING
    """,
    "blocked_ips": """
        ip STRING, request_count INT, click_view_ratio FLOAT, categories_count INT,
        blocked_at TIMESTAMP
    """,
    "ip_labels": "ip STRING, is_bot BOOLEAN, labelled_at TIMESTAMP",
    "offset_commits": """
        consumer_group STRING, partition_id BIGINT, next_offset BIGINT, committed_at TIMESTAMP
    """,
    "rule_sets": "rule_set_id BIGINT, max_requests INT, max_categories INT, max_ratio INT",
}

ARCHIVE_SCHEMA = (
    "ip STRING, ts TIMESTAMP, category_id INT, event_type STRING, event_date DATE"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_validated_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream whose first micro-batch contains all of its rows."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**FILE_STREAM_OPTIONS)
    # A streaming source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def read_validated_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns from Parquet; raise an error listing any missing or mistyped."""
    df = spark.read.parquet(path)
    actual = dict(df.dtypes)
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    errors = [
        f"{name} must be {sql_type} but is {actual.get(name, 'missing')}"
        for name, sql_type in expected.items()
        if actual.get(name) != sql_type
    ]
    if errors:
        raise ValueError(f"{path}: {'; '.join(errors)}")
    return df.select(*expected)
