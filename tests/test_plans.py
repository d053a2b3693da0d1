"""Physical-plan checks: listing queries stay in the JVM (no Python
evaluation nodes) and never build cartesian products."""

import pytest

from immostar.plans import learning, quality, relisted, reports

from tests.test_twins import QUERIES

PURE = dict(QUERIES)
PURE.update(
    {
        "approx_distinct_ids_by_day": quality.approx_distinct_ids_by_day,
        "approx_price_quantiles_by_city_type": reports.approx_price_quantiles_by_city_type,
        "approx_median_price_m2_by_city_month": reports.approx_median_price_m2_by_city_month,
        "estimate_listing_price": learning.estimate_listing_price,
        "learn_type_from_title": learning.learn_type_from_title,
        "cluster_relisted_properties": relisted.cluster_relisted_properties,
    }
)

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct", "PythonUDF")


@pytest.mark.parametrize("name", sorted(PURE))
def test_plan_is_native(spark, sf0001, name):
    df = PURE[name](spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name}: {node}"


def test_dedup_limits_each_key_before_the_shuffle(spark, sf0001):
    from immostar.plans.staging import staged_listings

    plan = staged_listings(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    lines = plan.split("\n")
    # Ids with many lines are picked by a semi join; what follows it only counts ids.
    frequent = next(i for i, ln in enumerate(lines) if "LeftSemi" in ln)
    exch = max(i for i, ln in enumerate(lines[:frequent]) if "Exchange" in ln)
    part = max(i for i, ln in enumerate(lines[:frequent]) if "WindowGroupLimit" in ln and "Partial" in ln)
    assert part > exch, "the partial limit runs below (before) the shuffle"


def test_price_quantiles_do_not_hold_groups(spark, sf0001):
    from immostar.plans.staging import raw_price_stats_by_transaction

    plan = raw_price_stats_by_transaction(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "percentile(" not in plan and "median(" not in plan
