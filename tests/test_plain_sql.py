"""Tests that every job expressible in SQL matches its reference query."""

import pyarrow as pa
import pytest

from gridledger import plain_sql
from gridledger.jobs import JOBS
from tests.compare import assert_same_table

JOBS_WITH_SQL = sorted(plain_sql.names() & JOBS.keys())
JOBS_NEEDING_OTHER_INPUT = {
    "decode_index_files",
    "import_lookup_files",
    "warehouse_test",
}
JOBS_WITHOUT_SQL = sorted(JOBS.keys() - set(JOBS_WITH_SQL) - JOBS_NEEDING_OTHER_INPUT)


@pytest.mark.parametrize(
    "other",
    [
        {"key": ["a", "a"], "value": [1.0, None]},
        {"key": ["a", "b"], "value": [1.00001, None]},
        {"key": ["a", "b"], "value": [1.0, float("nan")]},
        {"key": ["a", "b"], "value": [1, None]},
        {"key": ["a", "b", "b"], "value": [1.0, None, None]},
    ],
)
def test_assert_same_table_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_table(
            pa.table(other), pa.table({"key": ["b", "a"], "value": [None, 1.0]})
        )
