"""Delete-insert by key on partitioned Parquet equals a plain Python model of it."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripcraft.operators.materialize import replace_keys
from tripcraft.session import workspace

row = st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(["a", "b", "c"]), st.integers(0, 9))


def model(target, batch):
    keys = {k for k, _, _ in batch}
    return Counter([r for r in target if r[0] not in keys] + list(batch))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(row, min_size=0, max_size=25), batch=st.lists(row, min_size=0, max_size=10))
def test_replace_keys_matches_model(spark, target, batch):
    schema = "k int, part string, v int"
    path = workspace(spark, "replace_keys") + "/t"
    if target:
        replace_keys(spark, path, spark.createDataFrame(target, schema), ["k"], ["part"])
    replace_keys(spark, path, spark.createDataFrame(batch, schema), ["k"], ["part"])
    first = Counter(tuple(r) for r in spark.read.schema(schema).parquet(path).select("k", "part", "v").collect())
    assert first == model(target, batch)
    replace_keys(spark, path, spark.createDataFrame(batch, schema), ["k"], ["part"])
    again = Counter(tuple(r) for r in spark.read.schema(schema).parquet(path).select("k", "part", "v").collect())
    assert again == first


def test_staged_copies_go_after_the_swap(spark):
    from tripcraft.operators.materialize import list_names
    from tripcraft.session import shared_root

    path = workspace(spark, "replace_keys") + "/t"
    before = set(list_names(spark, f"{shared_root(spark)}/tripcraft"))
    for v in (1, 2):
        replace_keys(spark, path, spark.createDataFrame([(1, "a", v)], "k int, part string, v int"), ["k"], ["part"])
    new = set(list_names(spark, f"{shared_root(spark)}/tripcraft")) - before
    assert not [n for n in new if n.startswith(("staging", "batch"))]
