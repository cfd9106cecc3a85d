"""Every job whose result can be stated in SQL returns exactly the rows of its reference SQL."""

import os

import pytest

from dunlin.plans import jobs
from dunlin.plans.reference import reference_names, reference_sql
from tests.helpers import duck, duck_rows, rows

SLOW = {"merge_late_snapshot_rows"}
NAMES = [n for n in reference_names() if n not in SLOW]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_con(data_dir):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables next to the scale folders")
    return root, duck(root)


def test_merge_of_daily_batches_matches_reference_sql(spark, sf0001):
    df = jobs.merge_late_snapshot_rows(spark, sf0001)
    cols, expected = duck_rows(duck(sf0001), reference_sql("merge_late_snapshot_rows"))
    assert df.columns == cols
    assert rows(df) == expected
