"""Property tests: results do not depend on batch order, repetition or partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripmart import session
from tripmart.operators.impute import upper_medians
from tripmart.operators.loading import TableStore, merge_table

ROWS = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 3), st.integers(0, 99)),
    min_size=1,
    max_size=25,
)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _merged(spark, batches, order):
    store = TableStore.fresh(spark, session.run_folder(spark, "prop-merge"), "tripmart_props")
    out = None
    for b in order:
        out = merge_table(store, "t", batches[b], "id", "batch_no")
    return sorted(tuple(r) for r in out.select("id", "batch_no", "v").collect())


@SLOW
@given(rows=ROWS, replay=st.integers(1, 3))
def test_merge_is_idempotent_and_order_free(spark, rows, replay):
    df = spark.createDataFrame(rows, "id int, batch_no int, v int")
    batches = {b: df.filter(f"batch_no = {b}") for b in sorted({r[1] for r in rows})}
    order = sorted(batches)
    forward = _merged(spark, batches, order)
    again = _merged(spark, batches, order + [b for b in order if b <= replay])
    backward = _merged(spark, batches, list(reversed(order)))
    assert forward == again == backward
    latest = {}
    for i, b, v in rows:
        if i not in latest or b > latest[i][0]:
            latest[i] = (b, {v})
        elif b == latest[i][0]:
            latest[i][1].add(v)
    assert {r[0] for r in forward} == set(latest)
    assert all(r[1] == latest[r[0]][0] and r[2] in latest[r[0]][1] for r in forward)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.just(float("nan")), st.floats(-1e6, 1e6)), max_size=40))
def test_upper_median_matches_sorting(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    present = sorted(v for v in values if v is not None and v == v)
    want = present[len(present) // 2] if present else None
    assert upper_medians(df, ["x"])["x"] == want
