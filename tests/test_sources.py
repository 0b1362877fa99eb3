"""Tests for reading extracts and API responses. Corrupt files and bodies are synthetic."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.types import StructType

from chargelake.cli import main
from chargelake.entities import hardware
from chargelake.entities.assets import assets, companies
from chargelake.entities.cases import CaseFilter, get_enriched_incidents, work_orders
from chargelake.entities.constructions import constructions
from chargelake.operators.columns import nested_to_json, select_existing
from chargelake.plans import extraction
from chargelake.plans.ingest import (
    QUARANTINE_TABLE,
    InvalidResponseError,
    ingest_records,
)
from chargelake.plans.medallion import run_medallion
from chargelake.rules import REPORTING_DATE
from chargelake.sources import scratch
from chargelake.sources.extracts import Extracts
from chargelake.sources.responses import (
    classify_responses,
    land_responses,
    read_landed_responses,
    parse_typed_records,
)
from chargelake.sources.schemas import EQUIPMENT_OBJECT, EXTRACT_OBJECTS
from tests.rough_data import ROW_COUNTS, write_extracts
from tests.support import assert_rows_equal, frame, collect_sorted_rows, parse_utc

LOCAL_WAREHOUSE_CONF = {"spark.sql.warehouse.dir": "file:/tables"}
RESPONSE_SCHEMA = (
    "response_id bigint, fetched_at timestamp, object_name string, body string"
)
BUILDERS = [
    assets,
    companies,
    lambda source: get_enriched_incidents(source, CaseFilter()),
    work_orders,
    constructions,
    hardware.controls,
    hardware.posts,
    hardware.plugs,
]
REQUIRED_FIELDS = [
    "id",
    "change_id",
    "assetid",
    "asset__c",
    "controlo_tecnico__c",
    "equipment__c",
    "ativo__c",
    "construction__c",
    "tipo__c",
    "productfamily",
    "country__c",
    "type",
    "equipment_type__c",
]
OPTIONAL_FIELDS = {
    "district__c",
    "om_pse__c",
    "asset_manager__c",
    "description",
    "phone",
    "cae__c",
    "symptom__c",
    "origin",
    "ownerid",
    "technical_contact_pse__c",
    "external_service_provider__c",
    "source__c",
    "number_of_charging_stations__c",
    "localizacao__c",
    "location__c",
    "location__latitude__s",
    "id_mobi_e__c",
    "observations__c",
    "point_id__c",
    "stage__c",
    "product2__c",
}


def create_responses_df(spark, bodies, object_name=EQUIPMENT_OBJECT):
    fetched_at = parse_utc("2026-06-01T00:00:00.000007")
    rows = [
        (response_id, fetched_at, object_name, body)
        for response_id, body in enumerate(bodies)
    ]
    return frame(spark, RESPONSE_SCHEMA, rows)


def build_response_body(*records: str) -> str:
    return f'{{"totalSize": {len(records)}, "records": [{", ".join(records)}]}}'


def test_missing_or_corrupt_extract_raises(spark, tmp_path):
    (tmp_path / "assets.parquet").write_text("not Parquet")
    source = Extracts(spark, str(tmp_path))
    with pytest.raises(AnalysisException):
        source["accounts"]
    with pytest.raises((PySparkException, Py4JJavaError)):
        source["assets"]


def test_empty_filter_condition_returns_all_rows(spark, rough):
    source = Extracts(spark, rough)
    counts = [
        source.all_fields("assets", condition).count()
        for condition in (None, "", "false")
    ]
    assert counts == [ROW_COUNTS["A"], ROW_COUNTS["A"], 0]


def test_builders_preserve_schema_on_empty_input(spark, rough, tmp_path):
    full_source = Extracts(spark, rough)
    empty_source = Extracts(spark, write_extracts(tmp_path, {}))
    for builder in BUILDERS:
        assert builder(empty_source).dtypes == builder(full_source).dtypes
        assert builder(empty_source).isEmpty()


def test_builders_skip_optional_fields_missing_from_source(spark, rough, tmp_path):
    for path in Path(rough).iterdir():
        table = pq.read_table(path)
        pruned_table = table.drop_columns(
            list(OPTIONAL_FIELDS.intersection(table.column_names))
        )
        pq.write_table(pruned_table, tmp_path / path.name)
    full_source = Extracts(spark, rough)
    pruned_source = Extracts(spark, str(tmp_path))
    for builder in BUILDERS:
        assert not OPTIONAL_FIELDS.intersection(builder(pruned_source).columns)
        assert builder(pruned_source).count() > 0
    assert assets(pruned_source).count() == assets(full_source).count()
    assert_rows_equal(
        assets(pruned_source).select("district_name", "om_pse_name", "lote").distinct(),
        [("NA", "NA", None)],
    )


def test_all_tables_load_with_only_required_fields(spark, rough, warehouse):
    full_source = Extracts(spark, rough)
    minimal_source = full_source.with_frames(
        **{
            name: select_existing(full_source[name], REQUIRED_FIELDS)
            for name in (*EXTRACT_OBJECTS, "case_changes")
        }
    )
    for change_feed in (False, True):
        reports = run_medallion(
            minimal_source, warehouse, REPORTING_DATE, change_feed=change_feed
        )
        assert len(reports) == 27 and all(report.n_rows for report in reports)


def test_extract_field_names_are_case_insensitive(spark, rough, tmp_path):
    for path in Path(rough).iterdir():
        table = pq.read_table(path)
        pq.write_table(
            table.rename_columns([n.title() for n in table.column_names]),
            tmp_path / path.name,
        )
    lowercase_df, titlecase_df = (
        assets(Extracts(spark, str(data_dir))) for data_dir in (rough, tmp_path)
    )
    assert titlecase_df.columns == lowercase_df.columns
    assert_rows_equal(titlecase_df, lowercase_df)


def test_posts_include_all_control_and_equipment_columns(spark, rough):
    column_names = set(hardware.posts(Extracts(spark, rough)).columns)
    shared_columns = (
        "id",
        "name",
        "createddate",
        "lastmodifieddate",
        "systemmodstamp",
        "latitude",
        "longitude",
    )
    assert column_names >= {
        name + suffix for name in shared_columns for suffix in ("_x", "_y")
    }
    assert column_names >= {"nivel_tensao__c", "equipment_type__c", "location__c"}


def test_invalid_responses_are_never_classified_as_empty(spark):
    expected_verdicts = {
        None: "missing",
        "": "missing",
        " ": "malformed",
        build_response_body()[:-1]: "malformed",
        build_response_body() + "]": "malformed",
        build_response_body() + build_response_body(): "malformed",
        build_response_body() + ", 1": "malformed",
        build_response_body('{"Id": NaN}'): "malformed",
        "null": "error",
        f"[{build_response_body()}]": "error",
        '{"totalSize": "0", "records": []}': "error",
        '{"totalSize": 0, "records": "[]"}': "error",
        '{"totalSize": 1, "records": []}': "incomplete",
        f"\n {build_response_body()}\t": "empty",
        build_response_body("{}", "null"): "ok",
    }
    assert_rows_equal(
        classify_responses(create_responses_df(spark, expected_verdicts)).select(
            "body", "verdict"
        ),
        expected_verdicts.items(),
    )


def test_mixed_type_fields_preserve_numeric_literals(spark):
    literals = ["22", "22.0", "7.40", "-1E+2", "true"]
    records = [f'{{"Potencia_kW__c" :\n {value} }}' for value in literals]
    records.append(r'{"Name": "\"Potencia_kW__c\": 1,", "Potencia_kW__c": "é"}')
    parsed_df = parse_typed_records(
        create_responses_df(spark, [build_response_body(*records)]), EQUIPMENT_OBJECT
    )
    expected = [(None, value) for value in literals] + [('"Potencia_kW__c": 1,', "é")]
    assert_rows_equal(parsed_df.select("name", "potencia_kw__c"), expected)


def test_numeric_literals_are_preserved_for_unicode_escaped_keys(spark):
    records = [
        r'{"\u0050otencia\u005FkW__c": 22.0}',
        r'{"Potencia_\u006bW_\u005fc": 7.40}',
    ]
    parsed_df = parse_typed_records(
        create_responses_df(spark, [build_response_body(*records)]), EQUIPMENT_OBJECT
    )
    assert_rows_equal(parsed_df.select("potencia_kw__c"), [("22.0",), ("7.40",)])


def test_duplicate_json_keys_use_last_value(spark):
    body = (
        '{"done": true, "done": true, "totalSize": 5, '
        + build_response_body('{"Id": "a", "Id": "b"}')[1:]
    )
    responses_df = create_responses_df(spark.newSession(), [body])
    assert_rows_equal(
        classify_responses(responses_df).select("verdict", "total_size"), [("ok", 1)]
    )
    assert_rows_equal(
        parse_typed_records(responses_df, EQUIPMENT_OBJECT).select("id"), [("b",)]
    )


def test_retried_responses_do_not_duplicate_links(spark):
    body = build_response_body(*['{"Ativo__c": "a", "Construction__c": "c"}'] * 2)
    links_df = extraction.extract_of(
        create_responses_df(spark, [body] * 3, "Asset_Line__c"), "asset_lines"
    )
    assert_rows_equal(links_df, [("a", "c")] * 2)


def test_labels_keep_only_latest_name_of_renamed_user(spark):
    bodies = [
        build_response_body('{"Id": "u", "Name": "Ana"}', '{"Id": "v", "Name": "Rui"}'),
        build_response_body('{"Id": "u", "Name": "Zita"}'),
    ]
    labels_df = extraction.labels_of(create_responses_df(spark, bodies, "User"), {})
    assert_rows_equal(labels_df, [("u", "User", "Zita"), ("v", "User", "Rui")])


def test_nested_fields_round_trip_through_json(spark):
    record = {
        "Location__c": {"latitude": 41.0, "longitude": None, "extra": [1]},
        "Accessibility__c": ["Público"],
    }
    bodies = [build_response_body(json.dumps(record), '{"Location__c": null}')]
    serialized_df = nested_to_json(
        parse_typed_records(create_responses_df(spark, bodies), EQUIPMENT_OBJECT)
    )
    first_row, second_row = collect_sorted_rows(
        serialized_df.select("record_no", "location__c", "accessibility__c")
    )
    assert [json.loads(text) for text in first_row[1:]] == list(record.values())
    assert second_row == (2, None, None)


def test_record_field_names_are_case_insensitive(spark):
    bodies = [
        build_response_body(
            '{"ID": "a", "KW": "7.5", "other": 1}',
            '{"Id": "b", "kw": "7,5"}',
            '{"id": "c", "kw": true}',
        )
    ]
    parsed_df = parse_typed_records(
        create_responses_df(spark, bodies),
        EQUIPMENT_OBJECT,
        StructType.fromDDL("id string, kw double"),
    )
    assert_rows_equal(
        parsed_df, [(0, 1, "a", 7.5), (0, 2, "b", None), (0, 3, "c", None)]
    )


def test_landing_round_trip_is_lossless(spark, tmp_path):
    responses_df = create_responses_df(
        spark, [None, "", '{\n "cut": "é😀\\', build_response_body("{}")]
    )
    land_responses(responses_df, str(tmp_path))
    assert_rows_equal(read_landed_responses(spark, str(tmp_path)), responses_df)


def test_invalid_responses_are_quarantined_and_raise_in_strict_mode(
    spark, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    land_responses(
        create_responses_df(
            spark,
            [
                build_response_body('{"Id": "a", "attributes": {}}'),
                build_response_body(),
                "<html>",
            ],
        ),
        landing_dir,
    )
    with pytest.raises(InvalidResponseError):
        ingest_records(
            warehouse, landing_dir, EQUIPMENT_OBJECT, "landed.devices", strict=True
        )
    assert not warehouse.exists("landed.devices")

    ingest_records(warehouse, landing_dir, EQUIPMENT_OBJECT, "landed.devices")
    assert_rows_equal(
        warehouse.read(QUARANTINE_TABLE).select("body", "verdict"),
        [("<html>", "malformed")],
    )
    assert_rows_equal(warehouse.read("landed.devices").select("id"), [("a",)])
    assert "attributes" not in warehouse.read("landed.devices").columns


def test_extracts_round_trip_through_api_responses(spark, rough, warehouse, tmp_path):
    def read_records(name: str) -> list[dict]:
        return pq.read_table(f"{rough}/{name}.parquet").to_pylist()

    records_by_object = {
        object_name: read_records(name) for name, object_name in EXTRACT_OBJECTS.items()
    }
    for label in read_records("crm_labels"):
        fields = (
            ("Key__c", "Alias__c")
            if label["object_name"] == "Contact"
            else ("Id", "Name")
        )
        record = dict(zip(fields, (label["id"], label["name"])))
        records_by_object.setdefault(label["object_name"], []).append(record)
    pages = [
        ("Asset", [records_by_object["Asset"][0] | {"name": "before it was renamed"}])
    ]
    for name, records in records_by_object.items():
        split_index = 9 if name in EXTRACT_OBJECTS.values() else 0
        pages += [(name, records[:split_index]), (name, records[split_index:])]
    response_rows = [
        (
            response_id,
            parse_utc("2026-06-01T00:00"),
            name,
            build_response_body(*map(json.dumps, page)),
        )
        for response_id, (name, page) in enumerate(pages)
    ]
    landing_dir = str(tmp_path / "landing")
    extracts_dir = str(tmp_path / "extracts")
    land_responses(frame(spark, RESPONSE_SCHEMA, response_rows), landing_dir)

    label_args = ["--label-fields", "Contact", "Key__c", "Alias__c"]
    main(
        [
            "--warehouse",
            warehouse.root,
            "extract",
            landing_dir,
            extracts_dir,
            *label_args,
        ]
    )
    for name in [*EXTRACT_OBJECTS, "crm_labels"]:
        original_df, rebuilt_df = (
            Extracts(spark, path).all_fields(name) for path in (rough, extracts_dir)
        )
        assert sorted(rebuilt_df.dtypes) == sorted(original_df.dtypes)
        assert_rows_equal(rebuilt_df.select(*original_df.columns), original_df)


def test_write_extracts_skips_objects_with_only_failed_responses(spark, tmp_path):
    failed_df = create_responses_df(spark, ["<html>"])
    empty_response_df = create_responses_df(spark, [build_response_body()])
    assert extraction.write_extracts(failed_df, str(tmp_path)) == []
    assert extraction.write_extracts(empty_response_df, str(tmp_path)) == ["equipment"]


def test_scratch_files_are_written_under_configured_shared_dir(spark):
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    (file,) = scratch.materialize(
        spark.range(1, numPartitions=1), "numbers"
    ).inputFiles()
    assert f"{shared_dir}/numbers-" in file


def test_scratch_root_requires_shared_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_scratch_root(
            SimpleNamespace(conf=LOCAL_WAREHOUSE_CONF, sparkContext=context)
        )


def test_scratch_root_falls_back_to_sql_warehouse_dir_in_local_mode():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    scratch_root = scratch.get_scratch_root(
        SimpleNamespace(conf=LOCAL_WAREHOUSE_CONF, sparkContext=context)
    )
    assert scratch_root.startswith("file:/tables/")
