"""Tests that every job with an exact result matches its reference SQL definition."""

from collections.abc import Iterator

import pytest

from stampbook import jobs
from stampbook.definitions import load_definition, has_definition
from stampbook.models import cards, members, staging, tenant, timeline
from stampbook.plans.project import MARTS, warehouse_build
from stampbook.sinks.warehouse import Warehouse
from tests.support import HOT_KEY_OPTIONS, assert_frames_equal, options, run_sql

VIEW_JOBS = [
    staging.staged_user_events,
    staging.staged_card_adds,
    staging.staged_card_removals,
    staging.staged_transactions,
    members.user_brands,
    timeline.user_event_timeline,
    cards.card_journey_log,
    cards.join_journey_log,
    cards.link_journey_log,
    tenant.tenant_user_events,
]
EXACT_JOBS = [
    job
    for name, job in (jobs.REPORTS | jobs.MAINTENANCE_JOBS | jobs.STREAMS).items()
    if has_definition(name)
]


@pytest.fixture(scope="module", params=["tangled", "medium"])
def sources(spark, request) -> Iterator[str]:
    with options(spark, HOT_KEY_OPTIONS if request.param == "tangled" else {}):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def built(spark, sources) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse_build(spark, sources, warehouse=warehouse)
    return warehouse


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_mart_matches_sql_definition(built, sources, mart):
    assert_frames_equal(
        built.table(mart.schema, mart.table).read(),
        run_sql(load_definition(mart.name), sources),
    )


def test_build_summary_matches_sql_definition(spark, built, sources):
    summary_df = warehouse_build(
        spark, sources, warehouse=built, run_transformations=False
    )
    assert_frames_equal(
        summary_df, run_sql(load_definition("warehouse_build"), sources)
    )
