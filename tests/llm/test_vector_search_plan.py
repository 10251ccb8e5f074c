import numpy as np

from tidemark.llm.vector_graph import nearest


def test_queries_for_all_shards_are_not_gathered_on_the_driver(spark):
    vectors = np.random.default_rng(3).normal(size=(120, 4)).tolist()
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = nearest(rows, rows.where("vec_id % 10 = 0"), k=3, shard=40)
    assert found.count() == 36
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
