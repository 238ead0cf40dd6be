"""Tests for CSV ingestion. All records, including the malformed ones, are synthetic."""

import gzip
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.comparing import collect_sorted_rows
from tests.csv_by_hand import expected_load_results
from tests.running import STRESS_CONF, create_isolated_session
from tillhouse.functions.csv_fields import CsvFormat
from tillhouse.plans.staging import EVENTS, ITEMS, USERS, load_csv, read_load_status
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.csv_ingest import FILE_LEDGER, start_csv_ingest

IDS = [
    "007",
    '"7"',
    "",
    '""',
    r"\N",
    r'"\N"',
    " 7",
    "-7",
    "+7",
    "7.0",
    "1e3",
    "٧",
    "9" * 18,
    "9" * 19,
    "id",
]
AMOUNTS = [
    "5",
    "-0.005",
    "1.005",
    "1.004999",
    "99999999.994",
    "99999999.995",
    "0" * 50 + "1.5",
    "0." + "4" * 60,
]
AMOUNTS += ["9" * 60, "$5", '"5,5"', "5,5", ".5", "5.", "1e2", "NaN", "", " 5", '"5']
TIMES = [
    "2021-03-14 02:30:00",
    "2020-02-29 23:59:59",
    "2021-02-29 00:00:00",
    "2021-01-01 24:00:00",
    "2021-01-01",
]
TIMES += [
    "2021-01-01 00:00:60",
    "0000-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "1582-10-10 00:00:00",
    r"\N",
]
TIMES += [
    "9999-12-31 23:59:59",
    "2021-1-01 00:00:00",
    "2021-01-01T00:00:00",
    "2021-01-01 00:00:00\r",
]
TEXTS = [
    "plain",
    " padded ",
    '"a,b"',
    '"5"" disk"',
    r'"5\" disk"',
    '5" disk',
    r"a\b",
    r'"a\b"',
    r'"a\\"b"',
    r'"a\"',
]
TEXTS += [
    '"a"b',
    '""""',
    '""',
    "",
    r"\N",
    r'"\N"',
    "café \U0001f9e2",
    "x" * 5000,
    '"' + '""' * 3000 + '"',
]


def write_file(path: Path, *records: str, line_end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(record + line_end for record in ["any,header", *records]).encode()
    )
    return str(path.parent)


def load(warehouse, export, input_dir, csv=CsvFormat()) -> list[tuple]:
    load_csv(warehouse, export, input_dir, csv)
    return [
        row[1:]
        for row in collect_sorted_rows(
            read_load_status(warehouse, export),
            "load_seq",
            "status",
            *export.fields.names,
        )
    ]


@pytest.mark.parametrize(
    "export, choices",
    [
        (USERS, [IDS, AMOUNTS, TIMES]),
        (ITEMS, [IDS, TEXTS, TEXTS, TEXTS, TEXTS, AMOUNTS]),
        (EVENTS, [IDS, IDS, TEXTS, TEXTS, TEXTS, IDS, TIMES]),
    ],
    ids=["users", "items", "events"],
)
def test_edge_case_fields_match_reference_parser(spark, tmp_path, export, choices):
    records = ["", "too,few", "1," * 9]
    for column_index, values in enumerate(choices):
        for value in values:
            valid_fields = [
                str(100 + len(records)),
                *[column_values[0] for column_values in choices[1:]],
            ]
            records += [
                ",".join(
                    [
                        *valid_fields[:column_index],
                        value,
                        *valid_fields[column_index + 1 :],
                    ]
                ),
                ",".join(valid_fields),
            ]
    warehouse = Warehouse.open(create_isolated_session(spark, STRESS_CONF))
    assert load(
        warehouse, export, write_file(tmp_path / "a.csv", *records)
    ) == expected_load_results(records, export)


def test_parses_multiline_records_across_file_splits(spark, tmp_path):
    names = [
        "plain",
        '"two\nlines"',
        '"with, a\ncomma, too"',
        '"a gap\n\nin it"',
        '"at the end\n"',
        '"a\n""b""\nc"',
    ]
    rng = random.Random(3)
    records = [
        f"{item_id},{rng.choice(names)},{rng.choice(names)},S,Hats,1.50"
        for item_id in range(300)
    ]
    warehouse = Warehouse.open(
        create_isolated_session(spark, {"spark.sql.files.maxPartitionBytes": "900"})
    )
    actual = load(warehouse, ITEMS, write_file(tmp_path / "a.csv", *records))
    assert actual == expected_load_results(records, ITEMS)
    assert {status for status, *_ in actual} == {"loaded"}


def test_unclosed_quote_does_not_corrupt_other_records(warehouse, tmp_path):
    records = [
        '1,a,b,c,d,"1.00',
        '2,a,b,c,d,"2.00',
        "3,a,b,c,d,3.00",
        '4,"a',
        '5,12" pan,b,c,d,5',
        '6,12",b,c,d,6',
    ]
    assert load(
        warehouse, ITEMS, write_file(tmp_path / "in" / "a.csv", *records)
    ) == expected_load_results(records, ITEMS)


def test_parses_quoted_fields_with_many_lines_or_record_like_content(
    warehouse, tmp_path
):
    records = [
        '1,"Mug\n12, blue",Acme,S,Mugs,9.00',
        "12,Cap,Acme,S,Hats,5.00",
        '2,"' + "a\n" * 30_000 + '",b,c,d,1',
    ]
    records += ['3,"x\n4,a,b,c,d,4\ny",b,"\n",d,3']
    assert load(
        warehouse, ITEMS, write_file(tmp_path / "in" / "a.csv", *records)
    ) == expected_load_results(records, ITEMS)


def test_records_do_not_span_files(warehouse, tmp_path):
    write_file(tmp_path / "in" / "a.csv", '4,"open')
    input_dir = write_file(tmp_path / "in" / "b.csv", 'shut",b,v,c,2.00')
    assert [status for status, *_ in load(warehouse, ITEMS, input_dir)] == [
        "bad_shape"
    ] * 2


def test_custom_line_terminator_preserves_record_boundaries(warehouse, tmp_path):
    records = [
        '4,"open',
        'shut",US,mobile,view_item,3,',
        '1,"a\nb\nc',
        '1,2,"U\nS",mobile,view_item,3,',
    ]
    csv = CsvFormat(line_end="\x1e", multiline=False)
    input_dir = write_file(tmp_path / "in" / "a.csv", *records, line_end=csv.line_end)
    start_csv_ingest(warehouse, input_dir, csv).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read(FILE_LEDGER), "records", "bad_shape", "loaded"
    ) == [(4, 3, 1)]
    assert load(warehouse, EVENTS, input_dir, csv) == expected_load_results(
        records, EVENTS
    )


def test_keeps_first_valid_record_per_key_and_reports_reject_locations(
    warehouse, tmp_path
):
    write_file(tmp_path / "in" / "b.csv", "01,2.00,", ",3.00,")
    input_dir = write_file(tmp_path / "in" / "a.csv", "1,oops,", "1,1.00,")
    assert collect_sorted_rows(
        load_csv(warehouse, USERS, input_dir), "user_id", "ltv"
    ) == [(1, Decimal("1.00"))]
    rejects = collect_sorted_rows(
        warehouse.read(USERS.rejects), "file_name", "line_no", "raw_text", "status"
    )
    assert [(Path(name).name, *rest) for name, *rest in rejects] == [
        ("a.csv", 2, "1,oops,", "bad_value"),
        ("b.csv", 2, "01,2.00,", "repeated_key"),
        ("b.csv", 3, ",3.00,", "missing_key"),
    ]


def test_custom_csv_dialect(warehouse, tmp_path):
    input_dir = write_file(
        tmp_path / "in" / "a.csv", "1|'it''s|here\nnow'|a,b|NULL|\"|2", line_end="\r\n"
    )
    csv = CsvFormat(
        separator="|", quote="'", line_end="\r\n", null_marker="NULL", multiline=False
    )
    assert load(warehouse, ITEMS, input_dir, csv) == [
        ("loaded", 1, "it's|here\nnow", "a,b", None, '"', Decimal(2))
    ]


def test_custom_timestamp_format(spark, tmp_path):
    input_dir = write_file(
        tmp_path / "a.csv",
        "1,,14.03.2021 02:30",
        "2,,30.02.2021 12:00",
        "3,,1.1.21 0:00 Z",
        "4,,",
    )
    warehouse = Warehouse.open(create_isolated_session(spark, STRESS_CONF))
    actual = load(
        warehouse, USERS, input_dir, CsvFormat(time_format="dd.MM.yyyy HH:mm")
    )
    assert [status for status, *_ in actual] == [
        "loaded",
        "bad_value",
        "bad_value",
        "loaded",
    ]
    assert actual[0][-1] == datetime(2021, 3, 14, 2, 30)


def test_reads_compressed_files(warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv.gz").write_bytes(gzip.compress(b"id,ltv,date\n1,2,"))
    assert load(warehouse, USERS, str(tmp_path / "in")) == [
        ("loaded", 1, Decimal(2), None)
    ]


def test_separator_and_quote_must_differ():
    with pytest.raises(ValueError):
        CsvFormat(separator='"')


def test_streaming_ingest_loads_each_file_exactly_once(warehouse, tmp_path):
    make_view_record = "1,2,US,mobile,view_item,3,2021-01-0{} 00:00:00".format
    input_dir = write_file(
        tmp_path / "in" / "b.csv",
        make_view_record(2),
        make_view_record(2),
        "junk",
        "x" + make_view_record(9),
    )
    start_csv_ingest(warehouse, input_dir).awaitTermination()
    write_file(tmp_path / "in" / "a.csv", make_view_record(1))
    write_file(tmp_path / "in" / "header_only.csv")
    for _ in range(2):
        start_csv_ingest(warehouse, input_dir).awaitTermination()

    assert [
        (Path(name).name, *rest)
        for name, *rest, _ in collect_sorted_rows(warehouse.read(FILE_LEDGER))
    ] == [
        ("a.csv", 1, 0, 0, 1, datetime(2021, 1, 1)),
        ("b.csv", 4, 1, 1, 2, datetime(2021, 1, 2)),
    ]
    assert [
        date.day
        for _, date in collect_sorted_rows(
            warehouse.read(EVENTS.table), "load_seq", "date"
        )
    ] == [2, 2, 1]
    assert collect_sorted_rows(warehouse.read(EVENTS.rejects), "line_no", "status") == [
        (4, "bad_shape"),
        (5, "bad_value"),
    ]
