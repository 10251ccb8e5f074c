from tidemark.plans.quality import row_hashes


def test_rows_that_differ_only_in_where_a_null_is_have_different_hashes(spark):
    rows = [("x", None, 1), (None, "x", 1), ("x", "x", None), ("x", None, 1), (None, None, None), ("x", "", 1)]
    table = spark.createDataFrame(rows, "a string, b string, n int")
    for one in row_hashes(table.columns):
        assert table.select(one).distinct().count() == 5
