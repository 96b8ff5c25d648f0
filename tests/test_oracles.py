"""Every job with expected-result SQL returns the same rows as DuckDB running that SQL."""

import pytest

from tests.compare import assert_same, data_dir, duckdb_result, spark_result
from tests.jobs import ORACLES


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, name, sf):
    job, sql = ORACLES[name]
    tables = data_dir(sf) if sf != "odd" else data_dir("odd")
    expected = duckdb_result(sql, tables)
    actual = spark_result(job(spark, tables))
    assert_same(actual, expected, list(expected.columns))
