"""One key holding a third of all rows: operators stay exact, and the hot
key never has to fit in one window or one map."""

from pyspark.sql import functions as F

from immostar.operators.graph import connected_components
from immostar.operators.impute import fill_group_mode
from immostar.operators.quantiles import grouped_quantiles
from immostar.operators.rows import dedup_first, distinct_rows
from immostar.operators.sequences import change_summary

N = 30_000


def skewed(spark):
    # A third of the rows share the key "hot"; the rest spread over 2,000 keys.
    return spark.range(N).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 2000).cast("string")).alias("k"),
        F.col("id").alias("o"),
        ((F.col("id") * 7919) % 1000).cast("double").alias("v"),
        (F.col("id") % 40).alias("f"),
    )


def test_dedup_on_a_hot_key(spark):
    df = skewed(spark)
    got = {r.k: r.o for r in dedup_first(df, ["k"], ["o"]).collect()}
    want = {r.k: r.o for r in df.groupBy("k").agg(F.min("o").alias("o")).collect()}
    assert got == want and got["hot"] == 0


def test_only_frequent_keys_are_sorted_before_the_shuffle(spark):
    df = skewed(spark).withColumn("k", F.when(F.col("k") != "7", F.col("k")))
    firsts = dedup_first(df, ["k"], ["o"])
    rest = firsts._jdf.queryExecution().optimizedPlan().toString().split("LeftAnti")[0]
    assert "RepartitionByExpression" in rest
    got = {r.k: r.o for r in firsts.collect()}
    assert got == {r.k: r.o for r in df.groupBy("k").agg(F.min("o").alias("o")).collect()} and got[None] == 7


def test_distinct_rows_with_a_frequent_row(spark):
    df = skewed(spark).select(F.when(F.col("k") != "7", F.col("k")).alias("k"))
    counted = distinct_rows(df, count_col="n")
    assert "RepartitionByExpression" in counted._jdf.queryExecution().optimizedPlan().toString()
    rows = counted.collect()
    got = {r.k: r.n for r in rows}
    assert len(rows) == len(got) and got["hot"] == N // 3 and got[None] == 10 and sum(got.values()) == N


def test_quantiles_on_a_hot_group(spark):
    df = skewed(spark).withColumn("g", F.when(F.col("k") == "hot", "hot").otherwise("cold"))
    probs = [0.1, 0.5, 0.99]
    ours = {r.g: r for r in grouped_quantiles(df, ["g"], "v", probs, ["a", "b", "c"]).collect()}
    ref = {r.g: r.p for r in df.groupBy("g").agg(F.percentile("v", probs).alias("p")).collect()}
    for g, p in ref.items():
        assert [ours[g].a, ours[g].b, ours[g].c] == p


def test_mode_on_a_hot_group(spark):
    df = skewed(spark).select(
        "o",
        F.when(F.col("k") == "hot", "hot").otherwise("cold").alias("g"),
        F.when(F.col("o") % 5 == 0, F.lit(None)).otherwise((F.col("v") % 7).cast("string")).alias("q"),
    )
    rows = df.collect()
    counts = {}
    for r in rows:
        if r.q is not None:
            counts[(r.g, r.q)] = counts.get((r.g, r.q), 0) + 1
    mode = {}
    for (g, q), n in counts.items():
        if g not in mode or (-n, q) < (-counts[(g, mode[g])], mode[g]):
            mode[g] = q
    filled = {r.o: r.q for r in fill_group_mode(df, "q", ["g"], "Unknown").collect()}
    for r in rows:
        assert filled[r.o] == (r.q if r.q is not None else mode[r.g])


def test_change_summary_on_a_hot_key(spark):
    df = skewed(spark).select("k", "o", "v", "f", F.timestamp_seconds(F.col("f") * 86400 * 20).alias("t"))
    got = {r.k: r for r in change_summary(df, "k", ["t", "f", "o"], "v", [F.struct("t", "f"), F.trunc(F.to_date("t"), "month")]).collect()}
    hot = sorted((r.t, r.f, r.o, r.v) for r in df.where(F.col("k") == "hot").collect())
    seq = [x[3] for x in hot]
    assert got["hot"].n == len(seq) and got["hot"].first_value == seq[0] and got["hot"].last_value == seq[-1]
    assert got["hot"].n_changes == sum(1 for a, b in zip(seq, seq[1:]) if a != b)


def test_components_with_a_key_shared_by_a_third(spark):
    items = spark.range(N).select(F.concat(F.lit("i"), F.lpad(F.col("id").cast("string"), 6, "0")).alias("item"), "id")
    keys = items.select("item", F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("c"), (F.col("id") % 7).cast("string"))).alias("key"))
    out = connected_components(keys, "item", "key")
    hot = out.where(F.col("component") == "i000000").first()
    assert hot.size == N // 3
    assert out.select("component").distinct().count() == 8
