"""Properties of keyed upserts on generated tables (small, in memory)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.keyed_table import capture_changes, rebuild_from_change_rows, scd1_upsert

SCHEMA = "k bigint, v string"

keyed_rows = st.dictionaries(
    keys=st.one_of(st.none(), st.integers(min_value=0, max_value=12)),
    values=st.sampled_from(["a", "b", "c", None]),
    max_size=8,
)


def frame(spark, d):
    return spark.createDataFrame(list(d.items()), SCHEMA)


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=keyed_rows, source=keyed_rows)
def test_upsert_properties(spark, target, source):
    t, s = frame(spark, target), frame(spark, source)
    merged = scd1_upsert(t, s, ["k"], null_safe=True)
    expected = dict(target)
    expected.update(source)
    assert as_set(merged) == sorted(expected.items(), key=str)
    # idempotent: merging the same batch again changes nothing
    assert as_set(scd1_upsert(merged, s, ["k"], null_safe=True)) == as_set(merged)
    # the change rows, applied to the target, give the merged table
    changes = capture_changes(t, s, ["k"]).selectExpr("*", "1L AS _commit_version")
    base = t.selectExpr("*", "'insert' AS _change_type", "0L AS _commit_version")
    assert as_set(rebuild_from_change_rows(base.unionByName(changes), ["k"])) == as_set(merged)
    pre = changes.where("_change_type = 'update_preimage'").count()
    assert pre == changes.where("_change_type = 'update_postimage'").count() == len(set(target) & set(source))
