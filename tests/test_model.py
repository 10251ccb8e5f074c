"""The published model over two publications, and header drift of all kinds.

Headers are made up for the test.
"""

import pytest
from tidemark.plans.model import  check_references


def test_references_count_rows_and_values(spark):
    tables = {
        "child": spark.createDataFrame([(1,), (1,), (2,), (3,), (3,), (None,)], "ref long"),
        "parent": spark.createDataFrame([(1,), (1,), (None,)], "id long"), "none": spark.createDataFrame([], "ref long"),
    }
    rows = check_references(tables, [("child", "ref", "parent", "id"), ("none", "ref", "parent", "id")]).collect()
    assert [tuple(r) for r in rows] == [("child", "ref", "parent", 6, 1, 3, 2), ("none", "ref", "parent", 0, 0, 0, 0)]
