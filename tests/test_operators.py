"""Unit tests for the projection, filter, join, deduplication and merge operators."""

import json
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from chargelake.operators import columns, filters, joins, merging, ranking
from chargelake.operators.casting import align_to_schema
from chargelake.operators.conflicts import resolve_by_embedded_id
from chargelake.plans.layers import cast_by_column_name
from tests.support import assert_rows_equal, frame, collect_sorted_rows, parse_utc


def test_select_existing_deduplicates_columns_and_preserves_order(spark):
    df = frame(spark, "a int, `B.c` int, d int", [(1, 2, 3)])
    assert columns.select_existing(df, ["d", "missing", "b.C", "d"]).columns == [
        "d",
        "B.c",
    ]


def test_rename_existing_chains_renames_and_ignores_missing_columns(spark):
    df = frame(spark, "a int, z int", [(1, 2)])
    assert columns.rename_existing(df, {"a": "b", "b": "c", "x": "y"}).columns == [
        "c",
        "z",
    ]


def test_fill_defaults_fills_nulls_and_missing_columns(spark):
    df = frame(spark, "a string", [("",), (None,)])
    assert_rows_equal(
        columns.fill_defaults(df, {"a": "NA", "b": 0}), [("", 0), ("NA", 0)]
    )


def test_sanitize_column_names_handles_invalid_characters_and_collisions():
    raw_names = [
        "Task Owner",
        "PSE_O&M",
        "(state)",
        "state",
        "state_1",
        "STATE",
        "cost, {eur}=;",
        "()",
    ]
    expected = [
        "Task_Owner",
        "PSE_O_M",
        "state",
        "state_1",
        "state_1_1",
        "STATE_2",
        "cost___eur",
        "column",
    ]
    assert columns.sanitize_column_names(raw_names) == expected


@given(st.lists(st.text("aA1_ (&\n", max_size=4)))
def test_sanitize_column_names_returns_unique_names_and_is_idempotent(names):
    sanitized = columns.sanitize_column_names(names)
    assert len({name.lower() for name in sanitized}) == len(names)
    assert columns.sanitize_column_names(sanitized) == sanitized


def test_nested_to_json_preserves_nulls(spark):
    values = ({"x": 1.5, "y": None}, ["é", None], {"k": None})
    df = frame(
        spark,
        "s struct<x:double,y:double>, a array<string>, m map<string,int>",
        [values],
    )
    assert (
        tuple(map(json.loads, collect_sorted_rows(columns.nested_to_json(df))[0]))
        == values
    )


def test_stringify_mixed_converts_null_strings_only_in_mixed_columns(spark):
    df = frame(
        spark,
        "mixed string, plain string",
        [("None", "None"), ("nan", "nan"), ("1", "1")],
    )
    assert_rows_equal(
        columns.stringify_mixed(df, ["mixed", "absent"]),
        [(None, "None"), (None, "nan"), ("1", "1")],
    )


@pytest.mark.parametrize(
    ("ddl", "row", "expected"),
    [
        (
            f"lat double, lon double, at {columns.POSITION_SCHEMA}",
            (None, 2.0, (3.0, 4.0)),
            (3.0, 2.0),
        ),
        ("at string", ('{"latitude": 3, "longitude": null}',), (3.0, None)),
        ("lat double", (1.0,), (1.0, None)),
    ],
)
def test_coalesce_coordinates_prefers_flat_over_nested_columns(
    spark, ddl, row, expected
):
    result_df = columns.coalesce_coordinates(
        frame(spark, ddl, [row]), "lat", "lon", "at"
    )
    assert_rows_equal(result_df.select("latitude", "longitude"), [expected])


def test_silver_types_are_inferred_from_column_names_unless_overridden(spark):
    names = "data_passagem_GA SystemModstamp Price Contract_Value__c n_plugs updated_by".split()
    ddl = (
        ", ".join(f"{name} string" for name in names)
        + ", validated boolean, days_held bigint"
    )
    df = frame(
        spark, ddl, [("2024-01-05", "2024-01-05", "7,4", "7.4", " 2", "ana", True, 3)]
    )
    expected = (
        parse_utc("2024-01-05T00:00"),
        "2024-01-05",
        None,
        "7.4",
        2.0,
        "ana",
        None,
        3.0,
    )
    assert_rows_equal(cast_by_column_name(df, {"updated_by": StringType()}), [expected])


def test_align_to_schema_matches_columns_by_name(spark):
    df = frame(spark, "A string, k string, z int", [("7.5", "1", 0), ("1d", "x", 0)])
    aligned_df = align_to_schema(df, StructType.fromDDL("k int, a double, b string"))
    assert aligned_df.dtypes == [("k", "int"), ("a", "double"), ("b", "string")]
    assert_rows_equal(aligned_df, [(1, 7.5, None), (None, None, None)])


def test_filters_ignore_empty_lists_and_missing_columns(spark):
    df = frame(spark, "status string", [("a",), ("A",), (None,)])
    assert filters.filter_optional_in(df, {"status": [], "origin": ["x"]}).count() == 3
    assert filters.filter_period(df, "day", (date.min, date.min)).count() == 3
    assert (
        filters.filter_changed_since(
            df, "modified", parse_utc("2024-01-01T00:00")
        ).count()
        == 3
    )
    assert_rows_equal(filters.filter_optional_in(df, {"status": ["a"]}), [("a",)])


def test_filter_period_includes_full_utc_days(spark):
    included = [
        "2024-01-01",
        "2024-01-31T23:59:59.999+0000",
        "2023-12-31T23:00:00.000-0100",
        "2024-02-01T13:59:00.000+1400",
    ]
    excluded = [
        "2024-02-01",
        "2024-01-01T00:30:00.000+0100",
        "2024-01-32",
        "junk",
        None,
    ]
    df = frame(spark, "day string", [(text,) for text in included + excluded])
    filtered_df = filters.filter_period(
        df, "day", (date(2024, 1, 1), date(2024, 1, 31))
    )
    assert_rows_equal(filtered_df, [(text,) for text in included])


def test_filter_changed_since_includes_rows_at_watermark(spark):
    changed = ["2024-01-05", "2024-01-04T19:00:00.000-0500"]
    df = frame(
        spark,
        "at string",
        [(t,) for t in [*changed, "2024-01-05T00:59:59.999+0100", "n/d"]],
    )
    assert_rows_equal(
        filters.filter_changed_since(df, "at", parse_utc("2024-01-05T00:00")),
        [(t,) for t in changed],
    )
    assert filters.filter_changed_since(df, "at", None).count() == 4


@pytest.mark.parametrize(
    ("how", "nulls_match", "expected"),
    [
        ("left", False, [("", "empty"), ("x", None), (None, None)]),
        ("left", True, [("", "empty"), ("x", None), (None, "null")]),
        ("inner", False, [("", "empty")]),
        ("left_semi", False, [("",)]),
        ("left_anti", False, [("x",), (None,)]),
        ("left_anti", True, [("x",)]),
    ],
)
def test_null_join_keys_match_only_in_null_safe_joins(
    spark, how, nulls_match, expected
):
    left_df = frame(spark, "k string", [("",), ("x",), (None,)])
    right_df = frame(spark, "k string, v string", [("", "empty"), (None, "null")])
    assert_rows_equal(joins.join_on(left_df, right_df, "k", how, nulls_match), expected)


def test_duplicate_labels_do_not_fan_out_lookup(spark):
    fact_df = frame(spark, "key string", [("a",), ("b",), ("c",), (None,)])
    labels_df = frame(
        spark,
        "id string, name string",
        [("a", "z"), ("a", "Z"), ("a", None), ("b", None), (None, "x")],
    )
    labeled_df = joins.lookup_label(
        fact_df, "key", joins.dedupe_labels(labels_df), "label", "NA"
    )
    assert_rows_equal(labeled_df, [("a", "Z"), ("b", "NA"), ("c", "NA"), (None, "NA")])
    assert_rows_equal(
        joins.lookup_label(fact_df, "absent", labels_df, "label", "NA")
        .select("label")
        .distinct(),
        [("NA",)],
    )


def test_lookup_polymorphic_prefers_named_user_over_group_with_same_id(spark):
    fact_df = frame(
        spark, "owner string", [("both",), ("group",), ("unnamed",), ("neither",)]
    )
    users_df = frame(
        spark, "id string, name string", [("both", "user"), ("unnamed", None)]
    )
    groups_df = frame(
        spark,
        "id string, name string",
        [(key, "team") for key in ("both", "group", "unnamed")],
    )
    labeled_df = joins.lookup_polymorphic(
        fact_df, "owner", [users_df, groups_df], "name", "NA"
    )
    assert_rows_equal(
        labeled_df,
        [("both", "user"), ("group", "team"), ("unnamed", "team"), ("neither", "NA")],
    )


def test_join_suffixed_adds_suffixes_to_overlapping_columns(spark):
    left_df = frame(spark, "k int, name string, a int", [(1, "l", 2)])
    right_df = frame(spark, "k int, name string, b int", [(1, "r", 3)])
    joined_df = joins.join_suffixed(left_df, right_df, "k", "inner", ("_x", "_y"))
    assert joined_df.first().asDict() == {
        "k": 1,
        "name_x": "l",
        "a": 2,
        "name_y": "r",
        "b": 3,
    }


def test_dedupe_prioritizes_preferred_source_over_completeness(spark):
    rows = [
        ("a", 1, "GA", None),
        ("a", 2, "other", 5),
        ("b", 3, "GA", 2),
        ("b", 4, "GA", 5),
        ("c", 5, None, 9),
        ("c", 6, "other", 1),
        (None, 7, "GA", 1),
    ]
    df = frame(spark, "asset string, id int, source string, n int", rows)
    deduped_df = ranking.dedupe_by_preferred_source(
        df, "asset", "source", "GA", [F.desc("n"), "id"]
    )
    assert_rows_equal(deduped_df.select("id"), [(1,), (4,), (6,)])


def test_dedupe_by_key_ignores_missing_key_columns_with_warning(spark, caplog):
    df = frame(
        spark,
        "a string, b string",
        [("x", None), ("x", "2"), ("x", "2"), (None, "3"), (None, "1")],
    )
    deduped_df = ranking.dedupe_by_key(df.repartition(3), ["a", "line_no"])
    assert "line_no" in caplog.text
    assert_rows_equal(deduped_df, [("x", "2"), (None, "1")])
    assert_rows_equal(ranking.dedupe_by_key(deduped_df, ["a", "line_no"]), deduped_df)
    assert ranking.dedupe_by_key(df, ["line_no"]).count() == 4


@pytest.mark.parametrize(
    ("public_ids", "in_name", "kept"),
    [
        ([None], None, [0]),
        (["X", "X"], "Y", [0]),
        ([None, "X"], "X", [0]),
        (["X", "Y", "Y"], "Y", [1, 2]),
        (["X", "Y"], None, []),
        ([None, None], None, []),
    ],
)
def test_id_conflicts_are_resolved_by_id_embedded_in_parent_name(
    spark, public_ids, in_name, kept
):
    posts_df = frame(
        spark,
        "k int, id int, public string",
        [(1, *post) for post in enumerate(public_ids)],
    )
    parents_df = frame(spark, "k int, in_name string", [(1, in_name)])
    resolved_df = resolve_by_embedded_id(
        posts_df, parents_df, "k", "id", "public", "in_name"
    )
    assert_rows_equal(
        resolved_df.where("kept").select("id"), [(post_id,) for post_id in kept]
    )


def test_union_batches_matches_columns_by_name(spark):
    first_df = frame(spark, "a int, b int", [(1, 2), (1, 2)])
    second_df = frame(spark, "c int, a int", [(3, 4)])
    assert_rows_equal(
        merging.union_batches([first_df, second_df]),
        [(1, 2, None), (1, 2, None), (4, None, 3)],
    )


def test_upsert_replaces_entire_rows_and_never_matches_null_keys(spark):
    target_df = frame(
        spark, "k int, v string", [(1, "a"), (2, "b"), (2, "c"), (None, "d")]
    )
    source_df = frame(
        spark,
        "k int, v string, extra int",
        [(2, None, 0), (3, "e", 0), (None, "f", 0), (None, "f", 0)],
    )
    expected = [(1, "a", "kept"), (None, "d", "kept"), (3, "e", "inserted")]
    expected += 2 * [(2, None, "updated"), (None, "f", "inserted")]
    assert_rows_equal(merging.merge_upsert(target_df, source_df, ["k"]), expected)


def test_upsert_requires_ordering_for_duplicate_source_keys(spark):
    target_df = frame(spark, "k int, v string", [(1, "a")])
    source_df = frame(spark, "k int, v string", [(1, "b"), (1, "c")])
    with pytest.raises(merging.DuplicateKeyError):
        merging.merge_upsert(target_df, source_df, ["k"])
    assert_rows_equal(
        merging.merge_upsert(target_df, source_df, ["k"], [F.desc("v")]),
        [(1, "c", "updated")],
    )


def test_replace_groups_deletes_listed_groups_without_source_rows(spark):
    target_df = frame(
        spark, "k int, v string", [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")]
    )
    source_df = frame(spark, "k int, v string", [(1, "x")])
    group_keys_df = frame(spark, "k int", [(1,), (2,), (None,)])
    replaced_df = merging.replace_groups(target_df, source_df, ["k"], group_keys_df)
    assert_rows_equal(replaced_df, [(1, "x"), (3, "d"), (None, "e")])
    assert_rows_equal(
        merging.replace_groups(replaced_df, source_df, ["k"], group_keys_df),
        replaced_df,
    )
