"""Tests for CSV ingestion and export, using synthetic lines, some deliberately malformed."""

import csv
import random
from collections import Counter
from pathlib import Path

from forecourt.plans.csv_load import CsvLoads, read_listings_csv
from forecourt.schema import RAW_COLUMNS
from forecourt.session import session_settings
from forecourt.sources import csv_records
from forecourt.sources.csv_lines import parse_csv_lines, read_text_lines
from tests.support import make_raw_df, make_table_df, collect_tuples


def make_csv_lines_df(spark, lines_by_file):
    rows = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return make_table_df(spark, "listing_csv_lines", rows)


def test_quoting_rules(spark):
    long_title = 'x"",' * 50_000
    expected = {
        '" Price ",NAME,price': ("header", None, None),
        "1, a ,ignored": ("loaded", "1", " a "),
        '"","say ""hi"", ok",': ("loaded", None, 'say "hi", ok'),
        '1,17" Alu\\,': ("loaded", "1", '17" Alu\\'),
        '1,a""b,': ("loaded", "1", 'a""b'),
        '1, "a",': ("loaded", "1", ' "a"'),
        '1,"""",': ("loaded", "1", '"'),
        '1,"two\nlines",': ("loaded", "1", "two\nlines"),
        f'1,"{long_title}",': ("loaded", "1", long_title.replace('""', '"')),
        ",,": ("loaded", None, None),
        '1,"a"b,': ("malformed", None, None),
        '1,"a" ,': ("malformed", None, None),
        '1,"open"",': ("malformed", None, None),
        "1,a": ("malformed", None, None),
        "1,a,b,c": ("malformed", None, None),
        " ": ("malformed", None, None),
        "": ("skipped", None, None),
        None: ("skipped", None, None),
    }
    parsed_df = parse_csv_lines(
        make_csv_lines_df(spark, {1: expected}), ["price", "name", "brand"]
    )
    assert {
        r.line_text: (r.line_status, r.price, r.name) for r in parsed_df.collect()
    } == expected
    assert set(collect_tuples(parsed_df, "missing_columns", "brand")) == {(1, None)}


def test_reloading_file_replaces_loaded_and_quarantined_rows(spark, tmp_path):
    loads = CsvLoads(spark, str(tmp_path))
    initial_files = {
        1: ["name", "old", "a,b"],
        2: ["name", "kept", "kept", '"'],
        3: ["name", "withdrawn"],
    }
    loads.load(make_csv_lines_df(spark, initial_files))
    assert collect_tuples(loads.quarantine()) == [(1, 3, "a,b"), (2, 4, '"')]

    for _ in range(2):
        loads.load(make_csv_lines_df(spark, {1: ["name", "new"], 3: ["name"]}))
    listings = collect_tuples(loads.raw_listings(), "file_id", "name")
    assert listings == [(1, "new"), (2, "kept"), (2, "kept")]
    assert collect_tuples(loads.quarantine()) == [(2, 4, '"')]


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\r\n" for line_no in range(1, 1001))
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = read_text_lines(spark, str(tmp_path)).collect()
    assert len({(line.file_id, line.line_no) for line in lines}) == 2000
    assert all(line.line_text == str(line.line_no) for line in lines)


def test_reader_uses_per_file_headers_and_given_encoding(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,price\nPrüfung,100\n", encoding="latin-1")
    (tmp_path / "b.csv").write_text(
        "PRICE,photos,Name\n200,3,weiß\nbroken\n", encoding="latin-1"
    )
    listings_df, malformed_df = read_listings_csv(
        spark, str(tmp_path), encoding="ISO-8859-1"
    )
    assert collect_tuples(listings_df, "price", "name") == [
        ("100", "Prüfung"),
        ("200", "weiß"),
    ]
    assert collect_tuples(malformed_df, "line_no", "line_text") == [(3, "broken")]


def test_loads_multiline_fields_and_reports_unclosed_quotes(spark, tmp_path):
    content = b'name,price\r\n"two\r\n\r\nlines",1\r\n17" rims,2\r\n'
    content += b'"cut\r\n"short",3\r\nlast,4\r\n"end'
    (tmp_path / "a.csv").write_bytes(content)
    listings_df, malformed_df = read_listings_csv(spark, str(tmp_path))
    names_by_price = dict(collect_tuples(listings_df, "price", "name"))
    assert names_by_price == {"1": "two\r\n\r\nlines", "2": '17" rims', "4": "last"}
    assert collect_tuples(malformed_df, "line_no", "line_text") == [
        (6, '"cut\r\n"short",3'),
        (9, '"end'),
    ]


def test_export_round_trips_through_listings_and_stdlib_readers(
    spark, tmp_path, monkeypatch
):
    rng, fragments = random.Random(0), [
        *'a ,""\n\n\r\t\\#ü😀\ufeff\u2028',
        "\r\n",
        "007",
    ]
    rows = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(4))) for _ in RAW_COLUMNS)
        for _ in range(300)
    ]
    rows += [
        RAW_COLUMNS,
        ("",) * 21,
        ("",) * 21,
        ("long\n" * 500 + "x" * 100_000, *[""] * 20),
    ]
    raw_df = make_raw_df(
        spark, [dict(zip(RAW_COLUMNS, row, strict=True)) for row in rows] + [{}]
    )
    expected = Counter([*rows, ("",) * 21])

    export = csv_records.CsvExport(spark, str(tmp_path))
    export.replace(raw_df.limit(1))
    export_dir = export.replace(raw_df)
    assert export.live_paths() == [export_dir]
    record_counts = Counter()
    for path in Path(export_dir).glob("*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            header, *data_rows = map(tuple, csv.reader(file, strict=True))
        assert header == RAW_COLUMNS
        record_counts.update(data_rows)
    assert record_counts == expected

    monkeypatch.setattr(csv_records, "_BLOCK_LINES", 7)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        listings_df, malformed_df = read_listings_csv(spark, export_dir)
    assert Counter(map(tuple, listings_df.fillna("").collect())) == expected
    assert malformed_df.isEmpty()
