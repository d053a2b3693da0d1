"""Property-based checks of the core operators against plain Python on
random small inputs (groups with NULL keys, NULL values, ties)."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from immostar.operators.quantiles import grouped_quantiles
from immostar.operators.rows import dedup_first

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1,
    max_size=60,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_quantile(values, p):
    v = sorted(values)
    r = (len(v) - 1) * p
    lo, hi = math.floor(r), math.ceil(r)
    return v[lo] + (r - lo) * (v[hi] - v[lo])


@SETTINGS
@given(rows=ROWS, partitions=st.sampled_from([1, 3, None]))
def test_grouped_quantiles_match_python(spark, rows, partitions):
    df = spark.createDataFrame(rows, "g string, v long")
    probs = [0.0, 0.3, 0.5, 0.9, 1.0]
    got = {r.g: r for r in grouped_quantiles(df, ["g"], "v", probs, ["a", "b", "c", "d", "e"], partitions=partitions).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        for name, p in zip("abcde", probs):
            assert math.isclose(getattr(got[g], name), python_quantile(values, p), abs_tol=1e-9)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 5), st.integers(0, 3)), min_size=1, max_size=40))
def test_dedup_first_keeps_the_smallest_order(spark, rows):
    df = spark.createDataFrame(rows, "k string, o int, v int")
    got = {r.k: (r.o, r.v) for r in dedup_first(df, ["k"], ["o"]).collect()}
    expected = {}
    for k, o, v in rows:
        expected[k] = min(expected.get(k, (o, v)), (o, v))
    assert got == expected
