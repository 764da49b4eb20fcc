"""Check that each query with a same-named reference SQL statement returns identical rows."""

from importlib import import_module

import pytest

from tests.support.rows import assert_same_rows, from_spark, from_sql


def queries_with_sql():
    for module_name in ("blocklist", "detection", "feeds", "rings", "rules", "traffic"):
        query_module = import_module(f"botsieve.plans.{module_name}")
        for name, sql in vars(
            import_module(f"botsieve.plans.{module_name}_sql")
        ).items():
            if name.isupper() and callable(
                query := getattr(query_module, name.lower(), None)
            ):
                yield pytest.param(query, sql, id=name.lower())


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    expected = from_sql(data_dir, sql)
    assert expected, "the tables do not exercise this query"
    assert_same_rows(from_spark(query(spark, data_dir)), expected)
