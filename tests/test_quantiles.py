import random

from pyspark.sql import functions as F

from immostar.operators.quantiles import approx_quantiles, grouped_quantiles
from immostar.operators.running import STRETCH, OrderedGroups


def test_exact_quantiles_match_percentile(spark):
    rnd = random.Random(7)
    rows = []
    for g in ["a", "b", None]:
        n = {"a": 1000, "b": 7, None: 4}[g]
        for _ in range(n):
            rows.append((g, float(rnd.choice([rnd.randint(0, 50), rnd.randint(0, 10_000_000)]))))
    rows.append(("c", None))  # a group with no value gets no row
    rows.append(("d", 5.0))   # single value
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]
    names = [f"q{i}" for i in range(len(probs))]
    ours = {r.g: r for r in grouped_quantiles(df, ["g"], "v", probs, names, partitions=16).collect()}
    ref = {
        r.g: r
        for r in df.groupBy("g").agg(F.percentile("v", probs).alias("p")).where(F.col("p").isNotNull()).collect()
    }
    assert set(ours) == set(ref) == {"a", "b", None, "d"}
    for g, r in ref.items():
        for i, name in enumerate(names):
            assert abs(getattr(ours[g], name) - r.p[i]) <= 1e-6 * max(1.0, abs(r.p[i])), (g, name)


def test_extreme_values_do_not_crowd_the_others(spark):
    values = spark.range(20_000).select(F.when(F.col("id") == 7, 1e15).otherwise(F.col("id") / 1000).alias("v"))
    sizes = [r["count"] for r in OrderedGroups(values, [], ["v"], partitions=8).rows.groupBy(STRETCH).count().collect()]
    assert max(sizes) < 20_000 / 4
    found = grouped_quantiles(values, [], "v", [0.25, 0.5, 1.0], ["a", "b", "c"], partitions=8).first()
    assert list(found) == values.agg(F.percentile("v", [0.25, 0.5, 1.0])).first()[0]


def test_quartiles_of_one_to_four(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "v long")
    r = grouped_quantiles(df, [], "v", [0.25, 0.5, 0.75], ["a", "b", "c"]).collect()[0]
    assert (r.a, r.b, r.c) == (1.75, 2.5, 3.25)


def test_approx_quantiles_rank_error(spark):
    df = spark.range(0, 10_000).select((F.col("id") % 7).cast("string").alias("g"), (F.col("id") * 3).alias("v"))
    out = approx_quantiles(df, ["g"], "v", [0.5, 0.9], ["p50", "p90"]).collect()
    for r in out:
        vals = sorted(x.v for x in df.where(F.col("g") == r.g).collect())
        n = len(vals)
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            assert got in vals
            assert abs(vals.index(got) - p * n) <= max(1, 0.01 * n)
