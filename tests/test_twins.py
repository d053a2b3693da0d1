"""Every listing query against its DuckDB twin, on a tidy and an odd data set
(nulls, repeated rows and repeated keys)."""

import os

import pytest

from immostar.plans import jobs, quality, reports, sql_twins, staging, star
from immostar.sources import listings as sources

from tests.compare import duck, same_rows

QUERIES = {
    "read_raw_listings": sources.read_raw_listings,
    "stage_listings": jobs.stage_listings,
    "count_duplicate_listing_ids": staging.count_duplicate_listing_ids,
    "check_listing_primary_key": staging.check_listing_primary_key,
    "profile_raw_columns": staging.profile_raw_columns,
    "categorical_domains": staging.categorical_domains,
    "distinct_listing_rows": staging.distinct_listing_rows,
    "normalize_city_names": staging.normalize_city_names,
    "parse_publication_dates": staging.parse_publication_dates,
    "coerce_numeric_fields": staging.coerce_numeric_fields,
    "type_from_title": staging.type_from_title,
    "type_listings": staging.type_listings,
    "fill_publication_dates": staging.fill_publication_dates,
    "fill_district_by_city_mode": staging.fill_district_by_city_mode,
    "fill_type_from_title": staging.fill_type_from_title,
    "fill_transaction_by_price": staging.fill_transaction_by_price,
    "fill_terrain_zero_rooms": staging.fill_terrain_zero_rooms,
    "fill_rooms_by_type_median": staging.fill_rooms_by_type_median,
    "fill_build_year_by_city_type_median": staging.fill_build_year_by_city_type_median,
    "filter_listing_bounds": staging.filter_listing_bounds,
    "replace_outliers_with_group_median": staging.replace_outliers_with_group_median,
    "raw_price_stats_by_transaction": staging.raw_price_stats_by_transaction,
    "outlier_treatment_comparison": staging.outlier_treatment_comparison,
    "clean_listings": jobs.clean_listings,
    "engineer_features": jobs.engineer_features,
    "load_star_schema": jobs.load_star_schema,
    "listings_to_star": jobs.listings_to_star,
    "build_dim_date": star.build_dim_date,
    "build_dim_location": star.build_dim_location,
    "build_dim_bien": star.build_dim_bien,
    "build_dim_transaction": star.build_dim_transaction,
    "build_fact_annonces": star.build_fact_annonces,
    "profile_clean_columns": reports.profile_clean_columns,
    "city_value_counts": reports.city_value_counts,
    "latest_listings_top30": reports.latest_listings_top30,
    "price_stats_by_transaction": reports.price_stats_by_transaction,
    "price_quantiles_by_transaction": reports.price_quantiles_by_transaction,
    "iqr_outlier_report": reports.iqr_outlier_report,
    "iqr_outlier_total": reports.iqr_outlier_total,
    "iqr_outlier_rows": reports.iqr_outlier_rows,
    "iqr_outliers_by_city": reports.iqr_outliers_by_city,
    "monthly_price_m2_by_city": reports.monthly_price_m2_by_city,
    "district_price_m2_top10": reports.district_price_m2_top10,
    "rental_yield_by_district": reports.rental_yield_by_district,
    "city_market_summary": reports.city_market_summary,
    "price_tier_mix_by_city": reports.price_tier_mix_by_city,
    "surface_tier_mix_by_type": reports.surface_tier_mix_by_type,
    "listing_counts_rollup": reports.listing_counts_rollup,
    "district_price_trend_yoy": reports.district_price_trend_yoy,
    "raw_quality_report": quality.raw_quality_report,
    "quarantine_unparseable_raw_rows": quality.quarantine_unparseable_raw_rows,
    "file_duplicate_report": quality.file_duplicate_report,
    "late_listing_report": quality.late_listing_report,
    "repost_price_changes": quality.repost_price_changes,
}


def test_every_twin_has_a_query():
    assert set(sql_twins.TWINS) == set(QUERIES)


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_twin(spark, data_root, dataset, name):
    data_dir = os.path.join(data_root, dataset)
    df = QUERIES[name](spark, data_dir)
    cols, expected = duck(data_dir, sql_twins.TWINS[name])
    assert df.columns == cols
    msg = same_rows(df.collect(), expected)
    assert msg is None, msg
