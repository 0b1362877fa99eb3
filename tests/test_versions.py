"""Check that the record version selected for each key is consistent with related tables."""

from chargelake.history.changes import get_cases_as_of
from chargelake.plans.layers import conform_silver
from chargelake.sources.extracts import Extracts
from chargelake.views.survivors import deduplicated_milestones
from tests.support import assert_rows_equal, get_sample_dir


def test_deduplicated_milestones_view_matches_silver_table(spark, warehouse):
    data_dir = get_sample_dir("sf0.1")
    warehouse.overwrite(
        "bronze.milestones", Extracts(spark, data_dir)["operational_controls"]
    )
    conform_silver(warehouse, "milestones", ["construction__c"])
    assert_rows_equal(
        deduplicated_milestones(spark, data_dir), warehouse.read("silver.milestones")
    )


def test_later_as_of_snapshot_contains_all_extracted_cases(spark, rough):
    extracted_df = Extracts(spark, rough)["service_cases"]
    assert extracted_df.join(get_cases_as_of(spark, rough), "id", "left_anti").isEmpty()
