"""Every query with a result SQL statement returns the same bag of rows as DuckDB does."""

import pytest

from reckon.plans import result_sql, result_sql_names
from reckon.plans.catalog import BATCH_QUERIES
from tests.compare import bag_diff, duck, rows_of_duck, rows_of_spark

NAMES = [n for n in result_sql_names() if n in BATCH_QUERIES]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_result_sql(spark, name, folder_name):
    import os
    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    df = BATCH_QUERIES[name](spark, folder)
    cols, expected = rows_of_duck(duck(folder), result_sql(name))
    assert list(df.columns) == list(cols)
    got = rows_of_spark(df)
    only_spark, only_duck = bag_diff(got, expected)
    assert not only_spark and not only_duck, f"spark-only {only_spark} duck-only {only_duck}"
    assert len(got) == len(expected)
