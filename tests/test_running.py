"""Running values against plain loops, with groups that fill many stretches."""

import random

import pytest
from pyspark.sql import functions as F

from immostar.operators.impute import fill_forward_backward
from immostar.operators.running import STRETCH, OrderedGroups

SCHEMA = "g string, other string, t long, v long"


def made_up_rows(n: int) -> list[tuple]:
    rng = random.Random(2)
    groups = ["hot"] * 6 + [None] + [f"g{i}" for i in range(20)]
    return [(rng.choice(groups), "x" * rng.randint(0, 9), i, rng.choice([None, None, rng.randrange(1000)])) for i in rng.sample(range(10 * n), n)]


def expected(rows: list[tuple], grouped: bool) -> dict:
    out, state = {}, {}
    key = lambda r: r[0] if grouped else None
    for r in sorted(rows, key=lambda r: r[2]):
        s = state.setdefault(key(r), {"n": 0, "sum": 0, "xor": 0, "last": None})
        before = s["last"]
        s["n"] += 1
        s["sum"] += r[3] or 0
        s["xor"] ^= r[2] * 7
        s["last"] = before if r[3] is None else r[3]
        out[r[2]] = [s["n"], s["sum"], s["xor"], s["last"], before]
    following = {}
    for r in sorted(rows, key=lambda r: -r[2]):
        following[key(r)] = following.get(key(r)) if r[3] is None else r[3]
        out[r[2]] = (*out[r[2]], following[key(r)], state[key(r)]["n"])
    return out


@pytest.mark.parametrize("by", [["g"], []])
def test_running_values(spark, by):
    rows = made_up_rows(3000)
    groups = OrderedGroups(spark.createDataFrame(rows, SCHEMA).repartition(3), by, ["t"], partitions=16)
    one = F.lit(1)
    found = groups.running(n=("sum", one), sum=("sum", F.col("v")), xor=("xor", F.col("t") * 7), last=("last", F.col("v")), before=("before", F.col("v")), next=("next", F.col("v")), total=("total", one))
    assert found.columns == ["g", "other", "t", "v", STRETCH, "n", "sum", "xor", "last", "before", "next", "total"]
    assert found.select(STRETCH).distinct().count() > 10
    got = {r.t: tuple(r)[5:] for r in found.collect()}
    assert got == expected(rows, bool(by))
    # A second value can build on the first.
    again = groups.running(found.select("g", "t", STRETCH, "n"), m=("sum", F.col("n")))
    assert {r.t for r in again.where("n = 1 AND m = 1").collect()} == {t for t, x in got.items() if x[0] == 1}


def test_no_rows(spark):
    groups = OrderedGroups(spark.createDataFrame([], SCHEMA), ["g"], ["t"])
    assert groups.running(n=("sum", F.lit(1))).collect() == []


@pytest.mark.parametrize("by", [[], ["g"]])
def test_ordered_fill_of_many_rows_with_other_columns(spark, by):
    """Two million rows, so that partition limits come from samples."""
    rows = spark.range(2_000_000).select(
        F.pmod(F.xxhash64("id"), F.lit(5)).alias("g"),
        ((F.col("id") * 7_368_787) % 2_000_003).alias("t"),
        F.when(F.xxhash64("id", F.lit(1)) % 50 == 0, F.col("id")).alias("v"),
        F.repeat(F.lit("x"), (F.col("id") % 30).cast("int")).alias("other"),
    )
    found = fill_forward_backward(rows, "v", ["t"], by)
    assert found.columns == rows.columns
    plain = rows.drop("other").toPandas().sort_values("t")
    fill = (lambda f: getattr(plain.groupby("g")["v"], f)()) if by else (lambda f: getattr(plain["v"], f)())
    plain["v"] = fill("ffill")
    plain["v"] = fill("bfill")
    got = found.toPandas().sort_values("t")
    assert (got[["t", "v"]].to_numpy() == plain[["t", "v"]].to_numpy()).all()
