"""Test every exact job against its reference SQL query or brute-force implementation."""

import pytest

from ranklake.plans import sql_statements
from tests.brute_force import files, lake, pages, products
from tests.helpers import as_tuples, assert_same_rows, make_df

STATEMENTS = sql_statements()
BRUTE_FORCE_JOBS = {
    name: function
    for module in (pages, files, lake, products)
    for name, function in vars(module).items()
    if getattr(function, "gives_expected_rows", False)
}
MAIN_FLOWS = [
    "pages_to_labelled_listings",
    "category_crawl_to_snapshot",
    "csv_folder_to_snapshot",
    "food_label_export",
    "parquet_lake_inspection",
    "rank_movement",
]


def get_column_types(table):
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def get_expected_rows(tables, job):
    return (
        as_tuples(tables.sql(STATEMENTS[job]))
        if job in STATEMENTS
        else BRUTE_FORCE_JOBS[job](tables)
    )


@pytest.mark.parametrize("job", BRUTE_FORCE_JOBS)
def test_job_matches_brute_force(spark, tables, job):
    assert_same_rows(tables.run(spark, job), BRUTE_FORCE_JOBS[job](tables))


@pytest.mark.parametrize("job", MAIN_FLOWS)
def test_main_flow_matches_reference_on_sample_tables(spark, sample, job):
    assert_same_rows(sample.run(spark, job), get_expected_rows(sample, job))


@pytest.mark.parametrize(
    "job", ["sink_json_records", "sink_csv_bom", "sink_parquet_snappy"]
)
def test_history_round_trips_through_sink(spark, tables, job):
    expected = tables.sql(
        """SELECT DISTINCT dataset, captured_at, row_index, coalesce(rank, ''), coalesce(name, ''),
                  coalesce(original_price, 'N/A'), coalesce(sale_price, 'N/A') FROM listing_rows"""
    )
    assert_same_rows(tables.run(spark, job), as_tuples(expected))


def test_taxonomy_round_trips_through_yaml(spark, tables):
    assert_same_rows(
        tables.run(spark, "scan_taxonomy"),
        get_expected_rows(tables, "taxonomy_flatten"),
    )


def test_lake_scan_returns_all_rows_with_column_names_and_typed_values(spark, tables):
    expected = {
        (file.file_path, record_no): list(zip(file.table.column_names, row))
        for file in lake.files(tables)
        if file.footer
        for record_no, row in enumerate(as_tuples(file.table))
    }
    scanned_rows = as_tuples(tables.run(spark, "scan_parquet"))
    assert sorted(row[:2] for row in scanned_rows) == sorted(expected)
    for path, record_no, fields in scanned_rows:
        for field, (name, value) in zip(fields, expected[path, record_no], strict=True):
            assert field["name"] == name
            if f"{field['data_type']}_value" in field:
                assert repr(field[f"{field['data_type']}_value"]) == repr(value)
            else:
                assert (field["string_value"] is None) == (value is None)


def test_verify_readback_reports_only_missing_duplicated_and_modified_rows(
    spark, awkward, tmp_path
):
    assert awkward.run(spark, "verify_readback").isEmpty()
    copy_df = awkward.run(spark, "sink_parquet_snappy")
    missing, duplicated, modified, *unchanged = as_tuples(copy_df)
    make_df(
        spark,
        [duplicated, duplicated, (*modified[:-1], "1"), *unchanged],
        copy_df.schema.toDDL(),
    ).write.parquet(f"{tmp_path}/copy")
    assert_same_rows(
        awkward.run(spark, "verify_readback", copy_dir=f"{tmp_path}/copy"),
        [
            (*missing, "source", 1),
            (*duplicated, "copy", 1),
            (*modified, "source", 1),
            (*modified[:-1], "1", "copy", 1),
        ],
    )
