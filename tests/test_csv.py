"""Tests for reading and writing CSV. The malformed records are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from holdfast.errors import BadDataError, MissingInputError
from holdfast.frames import create_small_dataframe
from holdfast.functions.csv_values import parse
from holdfast.schemas import AMOUNT, TEXT, TIME, layout
from holdfast.sources import csv_input
from holdfast.sources.csv_input import read_csv_columns, read_csv_typed
from holdfast.sources.csv_output import export_csv, read_export
from tests.compare import assert_rows_equal

NOTES_SCHEMA = layout(note=TEXT, amount=AMOUNT)
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "NA",
    "null",
    "a,b",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    "#x",
    "é😀",
]
EDGE_CASE_STRINGS += [
    "one\ntwo",
    "one\r\ntwo",
    "\n",
    "end\r",
    "note,amount",
    "x\nnote,amount\n\ny",
]

PARSING_CASES = {
    AMOUNT: {
        " +1.5 ": Decimal("1.5"),
        "-0.0000005": Decimal("-0.000001"),
        "1E3": 1000,
        "0e99": 0,
        "1e-999999999": 0,
        "0000000000000000000000000000000000000000007": 7,
        "999999999999.9999994": Decimal("999999999999.999999"),
        **dict.fromkeys(
            ["999999999999.9999995", "1e12", "1e999999999", "1,5", "NaN", "NA", ""]
        ),
        **dict.fromkeys([".5", "5.", "1\n", "\t1", "1d", "٣"]),
    },
    LongType(): {"+7": 7, "9223372036854775808": None, "7.0": None},
    BooleanType(): {
        " YES ": True,
        "t": True,
        "0": False,
        "No": False,
        "maybe": None,
        "2": None,
    },
    TIME: {
        "2018-01-05": datetime(2018, 1, 5),
        " 2018-11-04T00:30:00.25": datetime(2018, 11, 4, 0, 30, 0, 250_000),
        **dict.fromkeys(
            ["2018", "2018-02-30", "2018/01/05", "2018-1-5", "2018-01-05 24:00:00"]
        ),
        **dict.fromkeys(
            ["2018-01-05 06:00", "2018-01-05 06:00:00Z", "2018-01-05 06:00:00.1234567"]
        ),
    },
}


@pytest.fixture
def csv_file(tmp_path):
    def write(text: str) -> str:
        (tmp_path / "notes.csv").write_bytes(text.encode())
        return str(tmp_path / "notes.csv")

    return write


@pytest.mark.parametrize(
    "data_type", PARSING_CASES, ids=lambda data_type: data_type.simpleString()
)
def test_parse_casts_valid_values_and_nulls_invalid_ones(spark, data_type):
    raw_df = create_small_dataframe(
        spark, [(text,) for text in PARSING_CASES[data_type]], "text string"
    )
    parsed_df = raw_df.select("text", parse(F.col("text"), data_type))
    assert dict(parsed_df.collect()) == PARSING_CASES[data_type]


@pytest.mark.parametrize("ending", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_distinguishes_null_from_empty_string(spark, csv_file, ending):
    path = csv_file(ending.join(["\ufeffnote,amount", ",1", '"",', "NA,2", ""]))
    assert_rows_equal(
        read_csv_typed(spark, path, NOTES_SCHEMA), [(None, 1), ("", None), ("NA", 2)]
    )


def test_reads_multiline_records_across_partition_boundaries(spark, csv_file):
    rng = random.Random(4)
    rows = [
        (rng.choice(EDGE_CASE_STRINGS), rng.choice(EDGE_CASE_STRINGS))
        for _ in range(300)
    ]

    def quote(text):
        return "" if text is None else '"' + text.replace('"', '""') + '"'

    path = csv_file(
        "note,amount\n" + "".join(f"{quote(a)},{quote(b)}\n" for a, b in rows)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_rows_equal(read_csv_typed(session, path, layout(a=TEXT, b=TEXT)), rows)


def test_keeps_record_identical_to_header(spark, csv_file):
    df = read_csv_typed(spark, csv_file("a,b\nx,y\na,b\n"), layout(a=TEXT, b=TEXT))
    assert_rows_equal(df, [("x", "y"), ("a", "b")])


@pytest.mark.parametrize(
    ("record", "reason"),
    [("x", "field_count"), ("x,1,2", "field_count"), ('x,""', "amount")],
)
def test_malformed_record_raises_even_on_count(spark, csv_file, record, reason):
    df = read_csv_typed(
        spark, csv_file(f"note,amount\nfine,1\n{record}\n"), NOTES_SCHEMA
    )
    with pytest.raises(PySparkException, match=rf"\({reason}\)"):
        df.count()


@pytest.mark.parametrize(
    "text", ["", 'note,amount\n"open,1\n'], ids=["empty", "open quote"]
)
def test_rejects_empty_file_or_unclosed_quote(spark, csv_file, text):
    with pytest.raises(BadDataError):
        read_csv_typed(spark, csv_file(text), NOTES_SCHEMA)


@pytest.mark.parametrize("task_bytes", ["200", "1m"])
@pytest.mark.parametrize("stray", ['a 5" nail', '"so-so'])
def test_unescaped_quotes_raise_instead_of_merging_records(
    spark, csv_file, task_bytes, stray
):
    notes = [stray if n in (10, 990) else "fine" for n in range(1000)]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", task_bytes)
    with pytest.raises(BadDataError, match="stray quote"):
        read_csv_typed(
            session, csv_file("note,amount\n" + ",1\n".join([*notes, ""])), NOTES_SCHEMA
        )


def test_rejects_record_exceeding_max_bytes(spark, csv_file, monkeypatch):
    monkeypatch.setattr(csv_input, "MAX_RECORD_BYTES", 100)
    with pytest.raises(BadDataError, match="stays open"):
        read_csv_typed(
            spark, csv_file('note,amount\n"' + "x,1\n" * 50 + '",1\n'), NOTES_SCHEMA
        )


@pytest.mark.parametrize("read", [read_csv_typed, read_csv_columns])
def test_error_names_missing_file_or_column(spark, csv_file, tmp_path, read):
    with pytest.raises(MissingInputError, match="absent.csv"):
        read(spark, str(tmp_path / "absent.csv"), NOTES_SCHEMA)
    with pytest.raises(MissingInputError, match="amount"):
        read(spark, csv_file("note\nx\n"), NOTES_SCHEMA)


def test_selects_columns_by_name_and_allows_missing_optional_file(
    spark, csv_file, tmp_path
):
    assert_rows_equal(
        read_csv_columns(spark, csv_file("amount,other,note\n1,?,x\n"), NOTES_SCHEMA),
        [("x", 1)],
    )
    assert_rows_equal(
        read_csv_columns(
            spark, str(tmp_path / "absent.csv"), NOTES_SCHEMA, optional=True
        ),
        [],
    )


def test_export_round_trip_is_lossless(spark, tmp_path):
    timestamp = datetime(2018, 11, 4, 0, 30, 0, 1)
    rows = [
        (text, Decimal(n).scaleb(-6), date(2018, 1, 1), timestamp, n / 3)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    rows.append((None,) * 5)
    df = create_small_dataframe(
        spark, rows, "a string, b decimal(18,6), c date, d timestamp_ntz, e double"
    )
    path = str(tmp_path / "out" / "table.csv")
    export_csv(df, path, ["b"])
    assert_rows_equal(read_export(spark, path, df.schema), rows)
    assert_rows_equal(read_csv_typed(spark, path, df.schema), rows)


@pytest.mark.parametrize("one_piece", [False, True])
def test_export_overwrites_and_sorts_across_part_files(spark, tmp_path, one_piece):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    output_dir = tmp_path / "numbers.csv"
    for row_count in (70, 50):
        export_csv(session.range(row_count), str(output_dir), [F.desc("id")], one_piece)
    parts = [
        part_file.read_text().split() for part_file in sorted(output_dir.glob("part-*"))
    ]
    assert (len(parts) == 1) == one_piece
    assert {part[0] for part in parts} == {"id"}
    assert [int(line) for part in parts for line in part[1:]] == list(range(49, -1, -1))
