"""Test RFQ file parsing, validation and ingestion. All malformed files are synthetic."""

import random
import re
from decimal import Decimal

import pytest

from quotewright.errors import InputError
from quotewright.jobs import part_match, rfq_ingest
from quotewright.plans import matching_sql
from quotewright.sources import csv_records, listing, rfq_csv
from tests.brute_force import extract_part_numbers, read_rfq_file, read_table
from tests.builders import ErpBuilder, make_erp, settings
from tests.comparison import (
    assert_same_rows,
    read_csv_folder,
    collect_sorted_rows,
    sql_rows,
)

UTF8_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
EXPECTED_STATUSES = {
    "": "EMPTY",
    f"{UTF8_BOM}\n\r\n": "EMPTY",
    'part_number\n"cut off': "MALFORMED",
    'part_number\n"A"x': "MALFORMED",
    "other\nA,": "MALFORMED",
    "PART_NUMBER, part_number\nA": "MISSING_COLUMN",
    " \npart_number\nA": "MISSING_COLUMN",
    "part_number": "NO_PARTS",
    'quantity,part_number\n1\n2,""\n3,  ': "NO_PARTS",
    f'{UTF8_BOM}"part_number"\r\n\r\n3/8"-HEX\r\n"a\r\n""b"",c"': "OK",
    "part_number,part_number\n0047,X\n47\nNA\nna ": "OK",
}


def make_rfq_files(spark, texts, first_id=0):
    rows = [
        {"file_id": file_id, "file_name": f"{file_id}.csv", "csv_text": text}
        for file_id, text in enumerate(texts, first_id)
    ]
    return make_erp(spark, rfq_files=rows).rfq_files


def expected_file_statuses(texts):
    for file_id, text in texts:
        status, lines = read_rfq_file(text)
        counts = (len(lines), len(set(extract_part_numbers(lines))))
        yield file_id, status, *(
            counts if status in ("OK", "NO_PARTS") else (None, None)
        )


def expected_lines(texts):
    for file_id, text in texts:
        for record_no, line in enumerate(read_rfq_file(text)[1], 1):
            quantity_text = (line.get("quantity") or "").strip(" ")
            decimal_match = re.fullmatch(r"-?[0-9]{1,10}(\.[0-9]{1,5})?", quantity_text)
            fields = map(
                line.get, ("part_number", "revision", "description", "quantity")
            )
            yield file_id, record_no, *fields, (
                Decimal(quantity_text) if decimal_match else None
            )


def test_validation_reports_status_and_reason_for_invalid_files(spark):
    results = sorted(
        rfq_csv.validate_files(make_rfq_files(spark, EXPECTED_STATUSES)).collect()
    )
    assert [result.status for result in results] == list(EXPECTED_STATUSES.values())
    assert (
        results[5].reason == "no column part_number; it has: PART_NUMBER,  part_number"
    )
    assert (results[-1].row_count, results[-1].unique_parts) == (4, 3)


def generate_random_csv_texts(count):
    rng = random.Random(11)
    headers = [
        "part_number,quantity,description\n",
        f'{UTF8_BOM}revision,"part_number",x,y\r\n',
        "",
    ]
    tokens = [
        "a",
        "1",
        " ",
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        '"',
        '""',
        '"x,\n"',
        "\x85",
        "ü",
        "\\",
    ]
    return [
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(12)))
        for _ in range(count)
    ]


def test_parsing_random_files_from_disk_matches_reference_parser(spark, tmp_path):
    # Skip texts ending in a bare carriage return, which is indistinguishable from CRLF on the last line.
    texts = [
        text
        for text in [*EXPECTED_STATUSES, *generate_random_csv_texts(150)]
        if not text.endswith("\r")
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    parsed = rfq_csv.parse_files(rfq_csv.read_csv_files(spark, str(tmp_path)))
    results = parsed.verdicts.collect()
    index_by_file_id = {
        row.file_id: int(row.file_name.removesuffix(".csv")) for row in results
    }
    assert sorted((index_by_file_id[row.file_id], row.status) for row in results) == [
        expected[:2] for expected in expected_file_statuses(enumerate(texts))
    ]
    lines = [
        (index_by_file_id[file_id], *fields)
        for file_id, *fields in parsed.lines.collect()
    ]
    assert_same_rows(lines, expected_lines(enumerate(texts)))


def test_parsing_random_text_matches_reference_parser(spark):
    texts = generate_random_csv_texts(3000)
    files_df = make_rfq_files(spark, texts)
    validation_df = rfq_csv.validate_files(files_df).drop("file_name", "reason")
    assert_same_rows(validation_df.collect(), expected_file_statuses(enumerate(texts)))
    lines_df = rfq_csv.parse_files(files_df).lines
    assert_same_rows(lines_df.collect(), expected_lines(enumerate(texts)))


def test_large_files_and_long_fields_are_not_truncated(spark):
    many_rows_csv = "part_number,description\n" + "".join(
        f'P{n},"a ""b"""\n' for n in range(50_000)
    )
    long_field_csv = 'part_number,description\nP,"' + 'x""\n' * 200_000 + '"'
    lines_df = rfq_csv.parse_files(
        make_rfq_files(spark, [many_rows_csv, long_field_csv])
    ).lines
    assert tuple(
        lines_df.selectExpr("count(*)", "max(length(description))").first()
    ) == (
        50_001,
        600_000,
    )


def test_realistic_files_are_validated_ingested_and_matched(spark, data_dir):
    texts = [
        (row["file_id"], row["csv_text"]) for row in read_table(data_dir, "rfq_files")
    ]
    validation_df = rfq_csv.rfq_file_validation_query(spark, data_dir).drop("file_name")
    assert_same_rows(validation_df.collect(), expected_file_statuses(texts))
    assert_same_rows(
        rfq_ingest.rfq_ingest_query(spark, data_dir).collect(), expected_lines(texts)
    )
    items = sql_rows(matching_sql.ALL_MATCHES, data_dir)
    parts_by_file = {
        file_id: set(extract_part_numbers(read_rfq_file(text)[1]))
        for file_id, text in texts
    }
    assert_same_rows(
        part_match.file_matches_query(spark, data_dir).collect(),
        [
            (file_id, *item)
            for file_id, parts in parts_by_file.items()
            for item in items
            if item[0] in parts
        ],
    )


def test_rejected_files_are_reported_without_blocking_matching(spark, tmp_path):
    files_df = make_rfq_files(spark, ["item\na", 'item\n"a', "item\nA\na", "item"])
    matches_df = part_match.write_file_matches(
        ErpBuilder().item("A").erp(spark), files_df, str(tmp_path), "item"
    )
    assert collect_sorted_rows(matches_df, "file_id", "FPARTNO") == [(0, "A"), (2, "A")]
    rejected = read_csv_folder(tmp_path / "rejected")
    assert sorted((row["file_id"], row["status"]) for row in rejected) == [
        ("1", "MALFORMED"),
        ("3", "NO_PARTS"),
    ]


def test_ingestion_is_idempotent_and_quarantines_invalid_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a+b (final) 100%.csv").write_text(
        "quantity,part_number\n5,A\nTBD,B\n"
    )
    (landing_dir / "empty.csv").write_text("")
    (landing_dir / "_urgent.csv").write_text("part_number\nU")
    (landing_dir / "_SUCCESS").write_text("")

    def ingest():
        store = rfq_ingest.open_ingest_store(spark, str(tmp_path / "inbox"))
        return (
            rfq_ingest.ingest_files(
                store, rfq_csv.read_csv_files(spark, str(landing_dir))
            ),
            store,
        )

    assert ingest()[0] == 3
    (landing_dir / "RFQ [2].csv").write_text("part_number\nC")
    assert ingest()[0] == 1
    count, store = ingest()
    assert (count, store.version) == (0, 2)
    assert collect_sorted_rows(
        store.read("lines"), "part_number", "record_no", "quantity"
    ) == [
        ("A", 1, 5),
        ("B", 2, None),
        ("C", 1, None),
    ]
    assert collect_sorted_rows(store.read("quarantine"), "file_name", "status") == [
        ("_urgent.csv", "HIDDEN"),
        ("empty.csv", "EMPTY"),
    ]
    assert ("a+b (final) 100%.csv", "OK") in collect_sorted_rows(
        store.read("files"), "file_name", "status"
    )


def test_incremental_ingestion_batches_files_and_reads_each_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "MAX_BATCH_FILES", 2)
    monkeypatch.setattr(listing, "NAMES_PER_TASK", 1)
    landing_dir = tmp_path / "new [1]"
    store = rfq_ingest.open_ingest_store(spark, str(tmp_path / "inbox"))
    landing_dir.mkdir()
    texts = {"a+b {é} 100%.csv": "part_number\nA", "empty.csv": "", "_urgent.csv": "x"}
    for name, text in texts.items():
        (landing_dir / name).write_text(text)
    partition_ids_df = listing.list_files(spark, str(landing_dir)).selectExpr(
        "spark_partition_id()"
    )
    assert len(set(collect_sorted_rows(partition_ids_df))) == 3
    assert (rfq_ingest.ingest_folder(store, str(landing_dir)), store.version) == (3, 2)

    read_uris = []
    original_read = csv_records.read_listed
    monkeypatch.setattr(
        csv_records,
        "read_listed",
        lambda *args: read_uris.extend(args[1]) or original_read(*args),
    )
    (landing_dir / "later.csv").write_text("part_number\nB")
    assert [rfq_ingest.ingest_folder(store, str(landing_dir)) for _ in range(2)] == [
        1,
        0,
    ]
    assert [uri.rpartition("/")[2] for uri in read_uris] == ["later.csv"]
    assert collect_sorted_rows(store.read("lines"), "part_number") == [("A",), ("B",)]
    assert collect_sorted_rows(store.read("quarantine"), "status") == [
        ("EMPTY",),
        ("HIDDEN",),
    ]


@pytest.mark.alone
def test_read_rfq_csv_preserves_row_order_and_string_keys(spark, tmp_path):
    keys = [
        "0012",
        "NA",
        "O'X",
        '3/8"',
        None,
        *(f"P{n * 37 % 1000}" for n in range(1000)),
    ]
    path = tmp_path / "rfq.csv"
    path.write_text(
        f"{UTF8_BOM}pos,item\r\n"
        + "".join(f"{n},{k or ''}\r\n\r\n" for n, k in enumerate(keys))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = rfq_csv.read_rfq_csv(spark, str(path), "item")
    assert [
        part for _, part in collect_sorted_rows(lines_df, "line_no", "part_number")
    ] == keys


def test_read_rfq_csv_supports_multiline_quoted_fields(spark, tmp_path):
    path = tmp_path / "RFQ [2].csv"
    path.write_text('part_number,description\nA,"one\nB,two\nthree"\nC')
    lines_df = rfq_csv.read_rfq_csv(spark, str(path))
    assert collect_sorted_rows(lines_df, "part_number", "description") == [
        ("A", "one\nB,two\nthree"),
        ("C", None),
    ]


@pytest.mark.alone
def test_multiline_fields_across_blocks_parse_identically_from_file_and_folder(
    spark, tmp_path
):
    rng = random.Random(5)
    descriptions = [
        "plain",
        '3/8" bolt',
        '"a\r\n\r\nb"',
        '"x,""y""\n"',
        '"' + 'P,""q""\n' * 150 + '"',
    ]
    records = (
        f"P{n},{rng.choices(descriptions, [9, 9, 9, 9, 1])[0]}\n" for n in range(300)
    )
    text = "part_number,description\n" + "".join(records)
    path = tmp_path / "rfq.csv"
    path.write_bytes(text.encode())
    expected = [(line[1], line[2], line[4]) for line in expected_lines([(0, text)])]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert (
            rfq_csv.read_csv_files(spark, str(tmp_path))
            .select("block")
            .distinct()
            .count()
            > 10
        )
        for source in (path, tmp_path):
            lines_df = rfq_csv.read_rfq_csv(spark, str(source))
            assert (
                collect_sorted_rows(lines_df, "line_no", "part_number", "description")
                == expected
            )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (None, "Cannot find"),
        ("", "no record"),
        ("item\nA", "it has: item"),
        ('part_number\nA\n"B', "quote"),
        ("part_number\nA\nB,C", "more fields"),
    ],
)
def test_missing_or_invalid_rfq_csv_raises_input_error(
    spark, tmp_path, text, complaint
):
    path = tmp_path / "rfq.csv"
    if text is not None:
        path.write_text(text)
    with pytest.raises(InputError, match=complaint):
        rfq_csv.read_rfq_csv(spark, str(path))
