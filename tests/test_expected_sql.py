"""Every job that has a expected-result SQL statement gives the same multiset of
rows as DuckDB running that statement over the same raw tables."""

from __future__ import annotations

import pytest

from patrolbook.operators.cleaning import clean_records
from patrolbook.operators.expected_sql import available, expected_sql
from patrolbook.plans import analytics
from patrolbook.sources import tables as T
from tests.compare import assert_same_multiset, duck_rows, spark_rows

NAMES = [n for n in available() if hasattr(analytics, n)]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_cleaned_table_matches_expected(spark, duck_factory, folder_name):
    import os
    from tests.conftest import data_root
    folder = os.path.join(data_root(), folder_name)
    got = clean_records(T.stop_records(spark, folder), T.make_aliases(spark, folder),
                        T.color_aliases(spark, folder))
    ref = duck_rows(duck_factory(folder), expected_sql("cleaned_all"), got.columns)
    assert_same_multiset(spark_rows(got), ref, "cleaned")


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_query_matches_expected(spark, duck_factory, name, folder_name):
    import os
    from tests.conftest import data_root
    folder = os.path.join(data_root(), folder_name)
    got = getattr(analytics, name)(spark, folder)
    ref = duck_rows(duck_factory(folder), expected_sql(name), got.columns)
    assert_same_multiset(spark_rows(got), ref, name)


STREAM_EQUIVALENTS = {"stream_daily_summary": "daily_summary",
                      "stream_severity_by_sub_agency": "severity_by_sub_agency"}
