"""What crosses the network: only the columns and rows that a result needs."""

import os

import pytest
from pyspark.sql import functions as F

from immostar.operators.lookup import join_stats
from immostar.plans import quality, relisted, staging
from immostar.plans.listings import first_line_per_listing
from immostar.sources.catalog import Warehouse
from immostar.sources.csv import scan_csv, sink_csv
from immostar.sources.listings import RAW_STORED_SCHEMA, read_raw_listings
from immostar.streaming.deliveries import write_batch_partition


@pytest.fixture(scope="module")
def listings(spark, tmp_path_factory):
    """Made-up deliveries: listing 1 comes twice, one price can't be read."""
    at = F.timestamp_seconds(F.lit(0))
    row = lambda i, line, prix: (i, "2024-01-02", "Villa " + "vue mer " * 40, "Rabat", "Agdal", None, "Vente", prix, "120", "3", "2", "1", "2001", "a.csv", line)
    rows = [row("1", 1, "900000"), row("1", 2, "950000"), row("2", 3, "30000000"), row("3", 4, "cher")]
    names = [c for c in RAW_STORED_SCHEMA.fieldNames() if c != "recu_le"]
    folder = str(tmp_path_factory.mktemp("listings"))
    types = ", ".join(f"{c} {'bigint' if c == 'ligne' else 'string'}" for c in names)
    spark.createDataFrame(rows, types).withColumn("recu_le", at).write.parquet(f"{folder}/annonces_brutes.parquet")
    spark.createDataFrame([("rabat", "rabat")], "alias string, ville string").write.parquet(f"{folder}/alias_villes.parquet")
    return folder


def window_columns(df):
    """The columns that the windows of a plan take in."""
    found, nodes = set(), [df._jdf.queryExecution().optimizedPlan()]
    while nodes:
        node = nodes.pop()
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Window":
            output = children[0].output()
            found |= {output.apply(i).name() for i in range(output.size())}
        nodes += children
    return found


def test_first_lines_leave_out_unread_columns(spark, listings):
    firsts = first_line_per_listing(read_raw_listings(spark, listings)).select("annonce_id", "prix")
    assert window_columns(firsts) == {"annonce_id", "prix", "recu_le", "fichier", "ligne"}
    assert sorted((r.annonce_id, r.prix) for r in firsts.collect()) == [("1", 900000.0), ("2", 30000000.0), ("3", None)]


def test_bounds_do_not_shuffle_titles(spark, listings):
    kept = staging.filter_listing_bounds(spark, listings)
    assert "titre" not in window_columns(kept)
    assert [r.annonce_id for r in kept.collect()] == ["1"]


def test_outlier_medians_read_written_listings(spark, listings):
    replaced = staging.replace_outliers_with_group_median(spark, listings)
    assert not window_columns(replaced)
    # Listing 2 has no property type, so its excessive price has no median.
    assert sorted((r.annonce_id, r.prix) for r in replaced.collect()) == [("1", 900000), ("2", None), ("3", None)]


def test_price_statistics_read_written_prices(spark, listings):
    stats = staging.raw_price_stats_by_transaction(spark, listings)
    assert "annonce_id" not in window_columns(stats)
    assert [(r.transaction, r.n, r.minimum, r.maximum) for r in stats.collect()] == [("Vente", 2, 900000, 30000000)]


def test_types_are_read_from_titles_before_the_shuffle(spark, listings):
    types = staging.fill_type_from_title(spark, listings)
    assert "titre" not in window_columns(types)
    assert {r.type_bien for r in types.collect()} == {"Villa"}


def test_only_unreadable_lines_are_compared(spark, listings):
    lines = quality.quarantine_of(spark.read.parquet(f"{listings}/annonces_brutes.parquet"))
    assert lines._jdf.queryExecution().optimizedPlan().nodeName() == "Aggregate"
    assert [(r.annonce_id, r.mauvais_prix) for r in lines.collect()] == [("3", True)]


def test_small_statistics_do_not_shuffle_the_rows(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        rows = spark.range(100_000).select("id", (F.col("id") % 3).alias("g"))
        joined = join_stats(rows, rows.groupBy("g").agg(F.max("id").alias("top")), ["g"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert joined.where("top - id < 3 AND id % 3 = g").count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_long_titles_are_linked_by_their_keys(spark, listings):
    typed = relisted.listings_with_title_keys(spark, listings)
    assert {len(r.titre) for r in typed.collect()} == {64}
    assert {(r.annonce_id, r.groupe, r.taille) for r in relisted.cluster_relisted_properties(spark, listings).collect()} == {(i, "1", 3) for i in "123"}


def test_lone_listings_are_not_grouped(spark, listings):
    typed = relisted.listings_with_title_keys(spark, listings)
    clusters = spark.createDataFrame([("1", "1", 2), ("2", "2", 1), ("3", "1", 2)], "annonce_id string, groupe string, taille bigint")
    merged = relisted.merged_properties(typed, clusters)
    assert merged._jdf.queryExecution().optimizedPlan().nodeName() == "Union"
    assert sorted((r.groupe, r.n_annonces, r.prix_min, r.surface) for r in merged.collect()) == [("1", 2, 900000, 120.0), ("2", 1, 30000000, 120.0)]


def test_tables_are_written_with_zstd(spark, tmp_path):
    Warehouse(spark, str(tmp_path), tag="zstd").reload(spark.range(3), "staging", "ids")
    files = [f for f in os.listdir(tmp_path / "staging" / "ids") if f.startswith("part-")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_micro_batches_are_written_with_zstd(spark, tmp_path):
    write_batch_partition(spark.range(3), 0, str(tmp_path / "log"))
    files = [f for f in os.listdir(tmp_path / "log" / "lot=0") if f.startswith("part-")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_csv_exports_are_compressed(spark, tmp_path):
    rows = spark.createDataFrame([("1", 'two\nlines, "quoted"'), ("2", None)], "annonce_id string, titre string")
    sink_csv(rows, str(tmp_path / "export"))
    files = [f for f in os.listdir(tmp_path / "export") if f.startswith("part-")]
    assert files and all(f.endswith(".csv.gz") for f in files)
    assert sorted(scan_csv(spark, str(tmp_path / "export"), rows.schema, multi_line=True).collect()) == sorted(rows.collect())
