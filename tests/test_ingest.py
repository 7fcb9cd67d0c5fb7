"""Landing files into bronze. The broken files are deliberately corrupted for the tests."""

import json
from datetime import date

import pytest

from assayer.freight.lake.files import load_consignments, explode_trip_stops
from assayer.plans.ingest import ingest_file, ingest_folder, ingest_lines
from assayer.sources.declared import DeclaredField
from assayer.sources.landing import AVRO_FORMAT, LandingFile, describe_landing
from tests.comparison import assert_rows_equal

TRIPS = [
    {
        "trip_id": 1,
        "vehicle": {"plate": "Ä-1"},
        "km": 5,
        "stops": [{"depot": "D01", "minutes": 3}, {"depot": "D02"}],
    },
    {"trip_id": 2, "km": 1.5, "stops": []},
]


def test_ingests_all_formats_and_isolates_file_failures(spark, lake, tmp_path):
    file_contents = {
        "Plain [1].txt": "ignored",
        "SHOUT.CSV": "a\n1\n",
        "Rates.2024.csv": 'a,b\n1,"x, ""y"""\n\n2\n3,z,surplus\n',
        "Trips.csv": "a\n1\n",
        "trips.json": '{"a": 1}\n\n{"a": 2\n{"a": 1}\n',
        "array.json": json.dumps(TRIPS, indent=2),
        "header_only.csv": "a,b\n",
        "cut.parquet": "upload interrupted",
        "torn.avro": "upload interrupted",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    for suffix, file_format in {
        "parquet": "parquet",
        "orc": "orc",
        "avro": AVRO_FORMAT,
    }.items():
        spark.range(0, 7, numPartitions=2).write.save(
            str(tmp_path / f"from_{suffix}.{suffix}"), file_format
        )

    expected_counts = {
        "rates": 3,
        "trips": 3,
        "array": 2,
        "header_only": 0,
        "from_parquet": 7,
        "from_orc": 7,
        "from_avro": 7,
    }
    for _ in range(2):
        audit_rows = ingest_folder(str(tmp_path), lake.bronze).collect()
        assert {
            table.name: table.frame.count() for table in lake.bronze.open()
        } == expected_counts
    assert {
        row.table_name.split(".")[1]: row.records
        for row in audit_rows
        if row.status == "Success"
    } == expected_counts
    assert {row.file_name for row in audit_rows if row.error} == {
        "Trips.csv",
        "cut.parquet",
        "torn.avro",
    }
    assert all(row.start_time <= row.end_time for row in audit_rows)
    assert_rows_equal(lake.bronze.read("rates"), [(1, 'x, "y"'), (2, None), (3, "z")])
    assert spark.read.json(str(tmp_path / "_audit" / "audit_log_*")).count() == 2 * len(
        audit_rows
    )


def test_empty_folder_returns_empty_audit_and_missing_folder_raises(lake, tmp_path):
    assert ingest_folder(str(tmp_path), lake.bronze).isEmpty()
    with pytest.raises(FileNotFoundError):
        ingest_folder(str(tmp_path / "mistyped"), lake.bronze)


def test_empty_file_does_not_overwrite_table(lake, tmp_path):
    for text, status in {"a\n1\n": "Success", "": "Failed"}.items():
        (tmp_path / "rates.csv").write_text(text)
        assert ingest_folder(str(tmp_path), lake.bronze).first().status == status
    assert_rows_equal(lake.bronze.read("rates"), [(1,)])


def test_describe_landing_sums_part_sizes_and_flags_name_collisions(spark, tmp_path):
    (tmp_path / "a.json").mkdir()
    for name, text in {
        "A.csv": "é",
        "a.json/1": "12",
        "a.json/2": "345",
        "a 100%.CSV": "1",
        "empty.orc": "",
    }.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    assert_rows_equal(
        describe_landing(spark, str(tmp_path)),
        [
            ("A.csv", 2, "csv", "a", True),
            ("a.json", 5, "json", "a", True),
            ("a 100%.CSV", 1, None, None, False),
            ("empty.orc", 0, "orc", "empty", False),
        ],
    )


@pytest.mark.parametrize(
    "text",
    [
        json.dumps(TRIPS, indent=2),
        json.dumps(TRIPS),
        "\n".join(["{", *map(json.dumps, TRIPS), '{"trip_id": 3} x', "[]"]),
    ],
    ids=["array over lines", "array on one line", "lines"],
)
def test_json_layouts_produce_same_rows(lake, tmp_path, text):
    (tmp_path / "trips.json").write_text(text)
    assert_rows_equal(
        explode_trip_stops(
            ingest_file(LandingFile(str(tmp_path), "trips.json"), lake.bronze)
        ),
        [
            (1, "Ä-1", None, 5.0, None, 1, "D01", 3),
            (1, "Ä-1", None, 5.0, None, 2, "D02", None),
            (2, None, None, 1.5, None, None, None, None),
        ],
    )


def test_json_layout_is_detected_per_part_file(lake, tmp_path):
    trips = [{"trip_id": trip_id} for trip_id in range(100)]
    json_lines = "\n".join(map(json.dumps, trips))
    json_array = json.dumps(trips * 2, indent=1)
    files = {
        "bracketed.json": ([f'[{{"trip_id": 0}}]\n{json_lines}'], 101),
        "emptied.json": ([f"[]\n{json_lines}"], 101),
        "announced.json": ([f"[export started]\n{json_lines}"], 101),
        "mixed.json": (
            [f"\N{ZERO WIDTH NO-BREAK SPACE}{json_array}\n", json_lines],
            300,
        ),
        "arrays.json": (['[{"trip_id": 1}]\n[{"trip_id": 2}]\n[3]'], 3),
        "object.json": ([json.dumps(TRIPS[0], indent=1)], 1),
        "elements.json": (['[{"trip_id": 1},\n 2, null, []]'], 4),
        "nothing.json": (["[]"], 0),
    }
    for name, (parts, _) in files.items():
        (tmp_path / name).mkdir()
        for part_index, text in enumerate(parts):
            (tmp_path / name / f"piece {part_index}").write_text(text, encoding="utf-8")
    audit_df = ingest_folder(str(tmp_path), lake.bronze).select(
        "file_name", "records", "error"
    )
    assert_rows_equal(
        audit_df,
        [(name, record_count, "") for name, (_, record_count) in files.items()],
    )
    assert_rows_equal(
        lake.bronze.read("mixed"), [(trip_id,) for trip_id in range(100)] * 3
    )


@pytest.mark.parametrize("odd_trips", [1, 9])
def test_field_type_mismatch_does_not_affect_other_trips(lake, tmp_path, odd_trips):
    mismatched_trips = [{"trip_id": 3, "stops": "n/a", "vehicle": "none"}] * odd_trips
    mismatched_trips.append(
        {
            "trip_id": 4,
            "vehicle": {"axles": "two"},
            "stops": [7, {"depot": "D03", "minutes": 5}],
        }
    )
    (tmp_path / "trips.json").write_text(
        "\n".join(map(json.dumps, [*TRIPS[:1] * 3, *mismatched_trips]))
    )
    bronze_df = ingest_file(LandingFile(str(tmp_path), "trips.json"), lake.bronze)
    expected = [(1, "Ä-1", 1, "D01", 3), (1, "Ä-1", 2, "D02", None)] * 3 + [
        (3, None, None, None, None)
    ] * odd_trips
    expected += [(4, None, 1, None, None), (4, None, 2, "D03", 5)]
    assert_rows_equal(
        explode_trip_stops(bronze_df).select(
            "trip_id", "plate", "stop_no", "depot", "minutes"
        ),
        expected,
    )
    assert "n/a" in str(bronze_df.filter("trip_id = 3").first())


def test_csv_type_inference_is_lossless(spark, tmp_path):
    values_by_type = {
        "boolean": ["true", "FALSE"],
        "int": ["-7", ""],
        "bigint": ["1", "9007199254740993"],
        "double": ["1", "2.50e1"],
        "date": ["2024-02-29", ""],
        "timestamp_ntz": ["2024-02-29", "2024-02-29 10:00"],
    }
    string_columns = [
        ["007", "1"],
        ["2.5d", "1"],
        ["2024-03", "2024-03-01"],
        ["0.5", "9007199254740993"],
        ["+4", "1"],
        ["", ""],
    ]
    rows = zip(
        *[
            [f"column.{index}", *values]
            for index, values in enumerate([*values_by_type.values(), *string_columns])
        ]
    )
    (tmp_path / "c.csv").write_text("\n".join(map(",".join, rows)))
    df = LandingFile(str(tmp_path), "c.csv").read(spark)
    assert [dtype for _, dtype in df.dtypes] == [
        *values_by_type,
        *["string"] * len(string_columns),
    ]
    assert df.collect()[1][:4] == (False, None, 9007199254740993, 25.0)


@pytest.mark.parametrize("other_lines", ["", "\nD01,soon,many,heavy,Ann"])
def test_consignment_parsing_is_independent_of_other_rows(lake, tmp_path, other_lines):
    header = "depot_code,booked_on,pieces,weight_kg,consignee"
    (tmp_path / "c.csv").write_text(f"{header}\n007,2024-03,2,2.5d,1.50{other_lines}")
    first_row = load_consignments(
        LandingFile(str(tmp_path), "c.csv"), lake.bronze
    ).first()
    assert first_row == (None, "007", None, 2, None, None, "1.50")


def test_corrupt_part_file_does_not_overwrite_table(spark, lake, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "Sales-2024 é.parquet"))
    assert ingest_folder(str(tmp_path), lake.bronze).first().records == 100
    (tmp_path / "Sales-2024 é.parquet" / "part-torn").write_text("upload interrupted")
    assert ingest_folder(str(tmp_path), lake.bronze).first().status == "Failed"
    assert lake.bronze.table_names() == ["sales_2024_u00e9"]
    assert lake.bronze.read("sales-2024 é").count() == 100


def test_invalid_values_become_null_without_changing_column_type(lake, tmp_path):
    lines = [
        "consignment_id,booked_on,pieces,fragile",
        "1,2024-01-05,2,true",
        "2,soon,2.5,perhaps",
    ]
    (tmp_path / "c.csv").write_text("\n".join(lines))
    typed_df = load_consignments(LandingFile(str(tmp_path), "c.csv"), lake.bronze)
    assert_rows_equal(
        typed_df.select("booked_on", "pieces", "fragile"),
        [(date(2024, 1, 5), 2, True), (None, None, None)],
    )


def test_ingest_lines_quarantines_invalid_lines_with_raw_text(lake, make_table):
    lines_df = make_table("line string", ["1,a", ",", "x,a", "1", ""]).frame
    ingest_lines(
        lines_df,
        "line",
        [DeclaredField("id", "int"), DeclaredField("name", "string")],
        lake.bronze,
        "names",
    )
    assert_rows_equal(lake.bronze.read("names"), [(1, "a"), (None, None)])
    assert_rows_equal(
        lake.bronze.read("names_quarantine"),
        [("x,a", "bad_value"), ("1", "field_count")],
    )
