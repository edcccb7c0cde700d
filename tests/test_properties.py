"""Property: any split of a keyed change log into batches gives the same current
table as compacting the whole log at once."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cadence.operators.changelog import compact_changelog
from cadence.sources.store import BatchStore

SCHEMA = "k long, v string, _seq long, _deleted boolean"

changes = st.lists(
    st.tuples(st.integers(0, 4), st.sampled_from(["a", "b", None]), st.booleans()),
    min_size=1, max_size=12)
cuts = st.lists(st.integers(1, 11), max_size=3)

_counter = itertools.count()


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(changes=changes, cuts=cuts)
def test_batches_equal_one_pass(spark, tmp_path_factory, changes, cuts):
    rows = [(k, v, seq, deleted) for seq, (k, v, deleted) in enumerate(changes)]
    whole = spark.createDataFrame(rows, SCHEMA)
    expected = sorted(tuple(r) for r in compact_changelog(whole, ["k"]).select(
        "k", "v", "_seq").collect())
    bounds = sorted({c for c in cuts if c < len(rows)})
    pieces = [rows[a:b] for a, b in zip([0, *bounds], [*bounds, len(rows)])]
    store = BatchStore(spark, str(tmp_path_factory.mktemp(f"store{next(_counter)}")),
                       ["k"], ["_seq"])
    for batch_id, piece in enumerate(pieces):
        store.write_batch(batch_id, spark.createDataFrame(piece, SCHEMA))
    store.write_batch(len(pieces) - 1, spark.createDataFrame(pieces[-1], SCHEMA))  # replay
    current = store.current(["k", "v", "_seq"])
    got = sorted(tuple(r) for r in current.collect()) if current is not None else []
    assert got == expected
