"""Replaying many batches in one pass equals applying them one by one (plain Python model)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from silverline.operators.changes import VersionedTable

KEYS = ["site", "src"]
VALUES = ["visits"]

# Batches of (site, src, visits) rows with unique keys per batch; few keys, so they repeat across batches.
batch_rows = st.dictionaries(
    keys=st.tuples(st.integers(0, 3), st.sampled_from(["ads", "web", "mail"])),
    values=st.integers(0, 50), min_size=1, max_size=6)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(batch_rows, min_size=1, max_size=4))
def test_replay_matches_sequential_model(spark, tmp_path_factory, batches):
    rows = [(v + 1, site, src, visits) for v, b in enumerate(batches) for (site, src), visits in b.items()]
    df = spark.createDataFrame(rows, "batch int, site int, src string, visits int")
    table = VersionedTable(spark, str(tmp_path_factory.mktemp("replay")), KEYS, VALUES)
    table.load(df, "batch", range(1, len(batches) + 1))
    state: dict = {}
    for v, b in enumerate(batches, start=1):
        inserted = sum(1 for k in b if k not in state)
        updated = len(b) - inserted
        state.update(b)
        got = {(r.site, r.src): r.visits for r in table.as_of(v).collect()}
        assert got == state
        log = table.changes(v).filter(f"_commit_version = {v}")
        kinds = {r._change_type: r.n for r in log.groupBy("_change_type").count()
                 .withColumnRenamed("count", "n").collect()}
        assert kinds.get("insert", 0) == inserted
        assert kinds.get("update_postimage", 0) == updated == kinds.get("update_preimage", 0)
