"""Tests for CSV ingestion. The malformed lines used here are synthetic."""

import csv
import logging
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from milepost.functions.csv_fields import SPACE_SEPARATED_TIME_FORMAT, split_fields
from milepost.plans.exports import clean_files
from milepost.plans.inference import describe_inferred, infer_field_types, load_inferred
from milepost.plans.ingest import (
    ARCHIVE_FILES,
    RAW_FILES,
    FileLayout,
    validate_lines,
    get_rejected_lines,
    load_files,
)
from milepost.schema import ACCIDENT_COLUMNS, EXPORT_COLUMNS
from tests.records import HEADER, make_accident, archive_line, raw_line, write_files
from tests.support import assert_same_rows, collect_rows, settings

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": 9_000,
    "spark.sql.files.openCostInBytes": 0,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}

VALID_FIELD_CASES = [
    ("tmc", "201", 201.0),
    ("tmc", "-.5", -0.5),
    ("tmc", "+5.", 5.0),
    ("tmc", "1.0E-4", 0.0001),
    ("severity", "-2147483648", -(2**31)),
    ("severity", "+007", 7),
    ("stop", "TRUE", True),
    ("stop", "fAlSe", False),
    ("start_time", "2016-02-29 00:00:00", datetime(2016, 2, 29)),
    ("start_time", "2019-03-10 02:30:00", datetime(2019, 3, 10, 2, 30)),
    ("start_time", "", None),
    ("zipcode", "01234", "01234"),
    ("street", ' a, "b" \\ ', ' a, "b" \\ '),
    ("id", "#1", "#1"),
]
INVALID_FIELD_VALUES = {
    "tmc": [
        "12B",
        "12d",
        "n/a",
        "NaN",
        "Infinity",
        " 1",
        "1,5",
        ".",
        "0x10",
        "-1e999",
        "٣",
    ],
    "severity": ["2.0", "2147483648", "1e2", " "],
    "stop": ["1", "t", "yes", "true "],
    "end_time": [
        "2019-02-30 10:00:00",
        "2019-02-03 24:00:00",
        "2019-02-03 23:59:60",
        "2019-2-3 10:00:00",
        "2019-02-03",
        "2019-02-03T10:00:00",
        "2019-02-03 10:00:00.5",
        "0000-01-01 00:00:00",
    ],
}


def run_line_checks(spark, lines, layout=RAW_FILES):
    lines_df = spark.createDataFrame(zip(lines), "raw_text string")
    return validate_lines(lines_df.withColumn("is_first", lit(False)), layout)


def test_accepts_valid_values(spark):
    rows = run_line_checks(
        spark, [raw_line(**{name: text}) for name, text, _ in VALID_FIELD_CASES]
    ).collect()
    assert [
        (row.status, row[name]) for row, (name, _, _) in zip(rows, VALID_FIELD_CASES)
    ] == [("accepted", value) for _, _, value in VALID_FIELD_CASES]


def test_reports_column_of_invalid_value(spark):
    cases = [
        (name, text) for name, texts in INVALID_FIELD_VALUES.items() for text in texts
    ]
    result_df = run_line_checks(
        spark, [raw_line(**{name: text}) for name, text in cases]
    )
    assert collect_rows(result_df, "reason", "bad_column") == [
        ("bad_value", name) for name, _ in cases
    ]


def test_assigns_expected_reason_to_each_line_type(spark):
    expected_by_line = {
        "": ("empty", None),
        " ": ("bad_shape", None),
        HEADER: ("bad_value", "tmc"),
        raw_line(number="x", stop="x"): ("bad_value", "number"),
        raw_line(number="x") + ",": ("bad_shape", None),
        raw_line().rsplit(",", 1)[0]: ("bad_shape", None),
        raw_line().rsplit(",", 1)[0] + ',"open': ("bad_shape", None),
        raw_line().replace("Mill Rd", 'Mill "Rd'): ("bad_shape", None),
        raw_line().replace("Mill Rd", 'Old "Mill" Rd'): (None, None),
        raw_line().replace("241.0", '"241.0"'): (None, None),
        "," * 48: (None, None),
    }
    assert collect_rows(
        run_line_checks(spark, expected_by_line), "reason", "bad_column"
    ) == list(expected_by_line.values())


def test_long_field_with_many_quotes_is_not_truncated(spark):
    text = 'a,"' * 200_000
    result_df = run_line_checks(
        spark, [raw_line(description=text), raw_line(description=text, stop="?")]
    )
    assert collect_rows(result_df, "description", "bad_column") == [
        (text, None),
        (None, "stop"),
    ]


printable_chars = st.characters(min_codepoint=32, codec="utf-8")
field_texts = st.text(st.sampled_from(',"\\ #a\0\t') | printable_chars)


@given(
    st.lists(st.tuples(field_texts, field_texts, field_texts), min_size=60, max_size=80)
)
def test_arbitrary_text_round_trips(spark, rows):
    def quote_field(text):
        return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text

    lines = [",".join(map(quote_field, row)) for row in rows]
    layout = FileLayout(
        StructType.fromDDL("a string, b string, c string"),
        False,
        SPACE_SEPARATED_TIME_FORMAT,
    )
    parsed_rows = collect_rows(run_line_checks(spark, lines, layout), "a", "b", "c")
    assert parsed_rows == [tuple(text or None for text in row) for row in rows]
    split_df = spark.createDataFrame(zip(lines), "line string").select(
        split_fields(col("line"))
    )
    assert collect_rows(split_df) == [(list(row),) for row in rows]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_line_numbers_across_file_splits(spark, tmp_path, line_end):
    line_counts = {"long.csv": 300, "short 1.csv": 8, "short+2.csv": 8}
    files = {
        name: [
            HEADER,
            *(
                raw_line(id=n) if n % 7 else f"cut {n}"
                for n in range(2, line_count + 1)
            ),
        ]
        for name, line_count in line_counts.items()
    }
    source = write_files(tmp_path / "in", files, line_end)
    with settings(spark, SMALL_PARTITIONS_CONF):
        load_result = load_files(spark, source, f"{tmp_path}/out")

    line_keys = [
        (name, n)
        for name, line_count in line_counts.items()
        for n in range(2, line_count + 1)
    ]
    assert_same_rows(
        collect_rows(load_result.rejected(), "file_name", "line_no", "raw_text"),
        [(name, n, f"cut {n}") for name, n in line_keys if n % 7 == 0],
    )
    assert_same_rows(
        collect_rows(load_result.records()),
        [
            (name, *map(make_accident(id=str(n)).get, ACCIDENT_COLUMNS))
            for name, n in line_keys
            if n % 7
        ],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_edge_case_lines_load_consistently_from_files_and_dataframe(
    spark, tmp_path, line_end
):
    streets = {
        '"left\rlane"': "left\rlane",
        "left\rlane": "left\rlane",
        '"Exit 5" closed': '"Exit 5" closed',
        'Old "Mill" Rd': 'Old "Mill" Rd',
        '"A, B" and "C, D"': '"A, B" and "C, D"',
    }
    valid_lines = [
        raw_line(city='a,"b"', county=None).replace("Mill Rd", raw_street)
        for raw_street in streets
    ]
    lines = [HEADER, *valid_lines, "", raw_line(tmc="1e999"), "cut\rshort"]
    source = write_files(tmp_path / "in", {"a.csv": lines}, line_end)
    load_result = load_files(spark, source, f"{tmp_path}/out")

    expected = [
        make_accident(street=street, city='a,"b"', county=None)
        for street in streets.values()
    ]
    assert [
        row.asDict() for row in load_result.records().drop("file_name").collect()
    ] == expected
    lines_df = spark.createDataFrame(
        enumerate(lines, 1), "line_no long, raw_text string"
    )
    for rejected_df in (
        load_result.rejected(),
        get_rejected_lines(lines_df, RAW_FILES),
    ):
        actual = sorted(collect_rows(rejected_df, "line_no", "reason", "raw_text"))
        assert actual == [(8, "bad_value", lines[7]), (9, "bad_shape", lines[8])]


def test_reads_subdirectories_and_identifies_files_by_relative_path(spark, tmp_path):
    file_names = ["a.csv", "2019/a.csv", "2019/late entries/a.csv", "year=2020/a.csv"]
    source = write_files(
        tmp_path / "in put", dict.fromkeys(file_names, [HEADER, raw_line()])
    )
    counts_df = load_files(spark, source, f"{tmp_path}/out").counts_by_file()
    assert_same_rows(collect_rows(counts_df), [(name, 1, 0) for name in file_names])
    single_file_result = load_files(spark, f"{source}/2019/a.csv", f"{tmp_path}/single")
    assert collect_rows(single_file_result.counts_by_file()) == [("a.csv", 1, 0)]


def test_rejects_line_with_invalid_utf8(spark, tmp_path):
    line = f"{raw_line(city='Cañon')}\r\n"
    (tmp_path / "a.csv").write_bytes(
        f"{HEADER}\n{line}".encode() + line.encode("latin-1")
    )
    load_result = load_files(spark, f"{tmp_path}/a.csv", f"{tmp_path}/out")
    assert collect_rows(load_result.records(), "city") == [("Cañon",)]
    assert collect_rows(load_result.rejected(), "line_no", "reason") == [
        (3, "bad_encoding")
    ]


def test_always_skips_first_line_and_reports_unexpected_headers(
    spark, tmp_path, caplog
):
    first_lines = {
        "as_declared.csv": HEADER,
        "table_names.csv": ",".join(ACCIDENT_COLUMNS),
        "swapped.csv": HEADER.replace("City,County", "County,City"),
        "blank.csv": "",
        "data.csv": raw_line(),
    }
    files = {name: [line, raw_line()] for name, line in first_lines.items()}
    source = write_files(tmp_path / "in", files)
    with caplog.at_level(logging.WARNING):
        load_result = load_files(spark, source, f"{tmp_path}/out")

    assert_same_rows(
        collect_rows(load_result.counts_by_file()),
        [(name, 1, 0) for name in first_lines],
    )
    assert_same_rows(
        collect_rows(load_result.unexpected_headers()), list(first_lines.items())[2:]
    )
    assert "3 header(s) differ" in caplog.text


def test_part_files_take_file_name_from_partition_directory(spark, tmp_path):
    part_files = {f"file_name=007/part-{i}.csv": [HEADER, raw_line()] for i in range(3)}
    load_result = load_files(
        spark, write_files(tmp_path / "in", part_files), f"{tmp_path}/out"
    )
    assert collect_rows(load_result.counts_by_file()) == [("007", 3, 0)]


def test_archive_layout_is_headerless_with_own_timestamp_format(spark, tmp_path):
    lines = [
        archive_line(),
        archive_line(),
        archive_line(start_time="2016-03-07 16:05:00"),
    ]
    source = write_files(tmp_path / "in", {"old.csv": lines})
    load_result = load_files(spark, source, f"{tmp_path}/out", ARCHIVE_FILES)
    assert (
        collect_rows(load_result.records())
        == [("old.csv", *map(make_accident().get, EXPORT_COLUMNS))] * 2
    )
    assert collect_rows(load_result.rejected(), "line_no", "bad_column") == [
        (3, "start_time")
    ]


def test_clean_files_export_reloads_with_archive_layout(spark, tmp_path):
    line_with_nulls = raw_line(
        id="gaps", city=None, county=None, distance_mi=0.00001, street='a,"b"'
    )
    source = write_files(
        tmp_path / "in", {"a.csv": [HEADER, raw_line(), line_with_nulls, "cut short"]}
    )
    clean_result = clean_files(spark, source, f"{tmp_path}/out")

    lines = [
        line
        for f in tmp_path.glob("out/export/*.csv")
        for line in f.read_text().splitlines()
    ]
    assert sorted((row[0], len(row)) for row in csv.reader(lines)) == [
        ("A-0", 47),
        ("gaps", 47),
    ]
    assert collect_rows(clean_result.records(), "city") == [("Alder",), ("Alder",)]
    assert collect_rows(clean_result.nulls_left().where("null_count > 0")) == [
        ("county", 1, 2)
    ]
    assert collect_rows(clean_result.loaded().rejected(), "raw_text") == [
        ("cut short",)
    ]
    reload_result = load_files(
        spark, f"{tmp_path}/out/export", f"{tmp_path}/again", ARCHIVE_FILES
    )
    assert_same_rows(
        collect_rows(reload_result.records(), *EXPORT_COLUMNS),
        collect_rows(clean_result.records()),
    )
    with pytest.raises(FileExistsError):
        clean_files(spark, source, f"{tmp_path}/out")


def test_schema_inference_selects_narrowest_compatible_type(spark, tmp_path):
    columns = {
        "Small": (["1", "", "-7"], "int"),
        "Large": (["1", "2147483648", "2"], "bigint"),
        "Huge": (["1", "9223372036854775808", "2"], "double"),
        "Code(x)": (["201.0", "3", "4"], "double"),
        "Time": (["2019-03-10 02:30:00", "", "2019-01-01 00:00:00"], "timestamp"),
        "Flag": (["True", "false", ""], "boolean"),
        "Spoiled": (["1", "2", "12B"], "string"),
        "Mixed": (["1", "true", "2019-01-01 00:00:00"], "string"),
        "Unreal": (["2019-01-01 00:00:00", "", "2019-02-30 00:00:00"], "string"),
        "Empty": (["", "", '""'], "string"),
    }
    header = ",".join(columns)
    first, second, third = (
        ",".join(row) for row in zip(*(values for values, _ in columns.values()))
    )
    ignored_lines = [header, "x," * len(columns), 'x,"' + "x," * len(columns), ""]
    files = {
        "b.csv": [header.upper(), second, third],
        "a.csv": [header, first, *ignored_lines],
    }
    assert_same_rows(
        collect_rows(infer_field_types(spark, write_files(tmp_path, files))),
        [
            (position, name, columns[name][1])
            for position, name in enumerate(columns, 1)
        ],
    )


def test_loads_unknown_columns_with_inferred_schema(spark, tmp_path):
    lines = [
        ",No. Lanes,Depth(in),Cleared",
        "A-1,2,0.5,2019-03-10 02:30:00",
        "A-2,,3,",
        "A-3,1",
    ]
    source = write_files(tmp_path / "in", {"a.csv": lines})
    load_result, _ = load_inferred(spark, source, f"{tmp_path}/out")
    assert collect_rows(
        load_result.records(), "field_1", "no__lanes", "depth_in", "cleared"
    ) == [
        ("A-1", 2, 0.5, datetime(2019, 3, 10, 2, 30)),
        ("A-2", None, 3.0, None),
    ]
    assert collect_rows(load_result.rejected(), "line_no", "reason") == [
        (4, "bad_shape")
    ]


def test_normalizes_header_to_unique_column_names(spark, tmp_path):
    header = 'Status,A b,a_b,a_b_2,"Größe, `m`",1'
    lines = [header, "open,1,true,,2.5,2019-03-10 02:30:00", header, "día,-4,FALSE,,,"]
    source = write_files(tmp_path / "in", {"a.csv": lines})
    load_result, schema_df = load_inferred(spark, source, f"{tmp_path}/out")
    expected_columns = ["status_2", "a_b", "a_b_2", "a_b_2_2", "grösse___m_", "1"]
    assert (
        load_result.records().columns[1:]
        == [row.column_name for row in schema_df.collect()]
        == expected_columns
    )
    timestamp = datetime(2019, 3, 10, 2, 30)
    null_pair = (None, None)
    assert collect_rows(describe_inferred(load_result, schema_df)) == [
        (1, "Status", "string", 2, 0, *null_pair, *null_pair, None, 4),
        (2, "A b", "int", 2, 0, -4.0, 1.0, *null_pair, *null_pair),
        (3, "a_b", "boolean", 2, 0, *null_pair, *null_pair, 1, None),
        (4, "a_b_2", "string", 2, 2, *null_pair, *null_pair, *null_pair),
        (5, "Größe, `m`", "double", 2, 1, 2.5, 2.5, *null_pair, *null_pair),
        (6, "1", "timestamp", 2, 1, *null_pair, timestamp, timestamp, *null_pair),
    ]


def test_empty_line_is_null_in_single_column_file(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.csv": ["lanes", "2", "", "3,4"]})
    load_result, _ = load_inferred(spark, source, f"{tmp_path}/out")
    assert collect_rows(load_result.records(), "lanes") == [(2,), (None,)]


def test_layout_rejects_reserved_column_name():
    with pytest.raises(ValueError, match="reason"):
        FileLayout(
            StructType().add("reason", "string"),
            has_header=True,
            times=SPACE_SEPARATED_TIME_FORMAT,
        )
