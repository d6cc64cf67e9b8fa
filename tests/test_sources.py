"""Tests for reading tables, CSV files, raw lines and file listings. The malformed files are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.comparison import assert_same_rows, collect_rows
from walletkin import (
    ColumnMapping,
    Period,
    as_transactions,
    read_connector,
    read_table,
    read_transactions_csv,
)
from walletkin.sources import csv_files, export_lines, listing

HEADER = "date_,from_address,to_address,tx_count"
DAY = date(2024, 1, 2)
LINES_SCHEMA = "path string, line_no bigint, line string"


@pytest.fixture
def bucket(tmp_path):
    """Return a helper that writes ``{path: text}`` to a temporary directory and returns its path."""

    def write_files(files):
        for name, text in files.items():
            path = tmp_path / "my bucket" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(text.encode())
        return str(tmp_path / "my bucket")

    return write_files


def test_mapping_renames_columns_defaults_count_and_deduplicates_events(table):
    source = table(
        [(1, 7, "x"), (1, 7, "x"), (2, 7, "x")], "event int, `user.id` int, item string"
    )
    mapping = ColumnMapping(
        wallet="user.id", contract="item", count=None, day=None, identity=["event"]
    )
    assert collect_rows(as_transactions(source, mapping)) == [("7", "x", 1)] * 2


@pytest.mark.parametrize(
    "mapping",
    [
        ColumnMapping(wallet="sender"),
        ColumnMapping(identity=["id"]),
        ColumnMapping(count="to_address"),
    ],
)
def test_missing_or_mistyped_columns_are_rejected(spark, table, mapping):
    table(
        [], "date_ date, from_address string, to_address string, tx_count int"
    ).createOrReplaceTempView("source")
    with pytest.raises(ValueError, match="the source"):
        read_table(spark, "source", mapping)


def test_read_connector_supports_generic_data_sources(spark, bucket):
    folder = bucket(
        {"a.json": '{"from_address": "a", "to_address": "b", "tx_count": 0.5}'}
    )
    assert collect_rows(
        read_connector(spark, "json", {"path": folder}, ColumnMapping(day=None))
    ) == [("a", "b", 0.5)]


@pytest.mark.parametrize(
    "text",
    [
        f"{HEADER}\n2024-01-02,0x0a,NA,3\n",
        f"{HEADER}\r\n2024-01-02,0x0a,NA,3\r\n",
        "tx_count,gas,to_address,date_,from_address\n3,9,NA,2024-01-02,0x0a\n",
        f",{HEADER}\n0,2024-01-02,0x0a,NA,3\n",
    ],
)
def test_csv_columns_are_resolved_by_name(spark, bucket, text):
    assert collect_rows(read_transactions_csv(spark, bucket({"a.csv": text}))) == [
        (DAY, "0x0a", "NA", 3)
    ]


def test_csv_fields_can_be_selected_and_reordered(spark, bucket):
    folder = bucket({"a.csv": "a,b,c\n1,2,3\n"})
    assert collect_rows(
        csv_files.read_csv(spark, folder, {"c": "int"}, ["c", "a"])
    ) == [(3, "1")]


@pytest.mark.parametrize(
    "header", ["date_,from_address,to_address", f"{HEADER},tx_count"]
)
def test_missing_or_duplicate_header_columns_are_rejected(spark, bucket, header):
    with pytest.raises(ValueError, match="tx_count"):
        read_transactions_csv(spark, bucket({"a.csv": header + "\n"}))


@pytest.mark.parametrize(
    "other", ["date_,to_address,from_address,tx_count\n,a,b,1\n", f"{HEADER}\n,a,b,x\n"]
)
def test_csv_read_fails_on_schema_mismatch(spark, bucket, other):
    folder = bucket({"a.csv": f"{HEADER}\n2024-01-02,a,b,1\n", "b.csv": other})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_transactions_csv(spark, folder).collect()


@pytest.mark.parametrize(
    ("address", "line_end"),
    [("a,b", "\n"), ("a\nb", "\n"), ('"\r\n\n,"' + "x\n" * 300, "\r\n")],
)
def test_csv_with_multiline_fields_is_split_into_partitions(
    spark, bucket, configure, address, line_end
):
    configure("spark.sql.files.maxPartitionBytes", "400")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    escaped = address.replace('"', '""')
    lines = [
        HEADER,
        *[f'2024-01-02,"{escaped}","{escaped}",{n}' for n in range(20)],
        "",
        '2024-01-02,"",c,',
    ]
    folder = bucket({"a.csv": line_end.join(lines), "b.csv": f"{HEADER}\n,plain,c,1\n"})
    df = read_transactions_csv(spark, folder)
    expected = [
        *[(DAY, address, address, n) for n in range(20)],
        (DAY, None, "c", None),
        (None, "plain", "c", 1),
    ]
    assert_same_rows(df, expected)
    assert (
        df.filter("date_ IS NOT NULL").select(spark_partition_id()).distinct().count()
        > 1
    )


@pytest.mark.parametrize(
    "text",
    [
        'date_,to_address,from_address,tx_count\n,"a\nb",c,1',
        f'{HEADER}\n,a",c,1\n,b",c,1',
    ],
)
def test_multiline_read_fails_on_header_mismatch_or_invalid_quoting(
    spark, bucket, text
):
    folder = bucket({"a.csv": f"{HEADER}\n" + "2024-01-02,a,b,1\n" * 9, "b.csv": text})
    with pytest.raises(Exception, match="header or the quoting"):
        read_transactions_csv(spark, folder).collect()


def test_line_numbers_are_preserved_across_splits(spark, bucket, configure):
    configure("spark.sql.files.maxPartitionBytes", "200")
    texts = ["" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 100)]
    unreadable = {"day 2/c.csv.gz": "opening this file would fail"}
    folder = bucket(
        {"day 1/100%+.csv": "\n".join(texts), "day 1/b.csv": "only", **unreadable}
    )
    expected = [
        ("day 1/100%+.csv", line_no, text)
        for line_no, text in enumerate(texts, start=1)
    ]
    lines = export_lines.read_lines(spark, folder, col("path").startswith("day 1/"))
    assert_same_rows(lines, [*expected, ("day 1/b.csv", 1, "only")])


def test_select_fields_defaults_to_all_fields(table):
    lines = table(
        [("a", 1, "x,y"), ("a", 2, "1,2"), ("b", 1, "x,,z"), ("b", 2, "3,4,5")],
        LINES_SCHEMA,
    )
    fields = export_lines.select_fields(lines)
    assert fields.columns == ["path", "line_no", "x", "y", "z"]
    assert_same_rows(fields, [("a", 2, "1", "2", None), ("b", 2, "3", None, "5")])


def test_skipped_objects_are_reported(table):
    lines = table(
        [
            ("good", 1, "x,y"),
            ("twice", 1, "x,x"),
            ("case", 1, "X"),
            ("headless", 2, "x"),
        ],
        LINES_SCHEMA,
    )
    assert_same_rows(
        export_lines.skipped_objects(lines, ["x"]),
        [("twice", "x,x"), ("case", "X"), ("headless", None)],
    )


def test_listing_finds_files_recursively_and_filters_by_date(spark, bucket):
    dated_paths = [
        f"my_net/{layout}/2024-01-0{day}/part.csv"
        for layout in listing.LAYOUTS
        for day in (1, 2)
    ]
    paths = [
        *dated_paths,
        "top 100%.csv",
        "a/_hidden/.deeper[1]/file",
        "a/_key=1/file",
        "a/_SUCCESS",
    ]
    objects = listing.list_files(spark, bucket(dict.fromkeys(paths, "four")))
    assert_same_rows(
        objects.select("path", "size_bytes"), [(path, 4) for path in paths]
    )
    for dates in (
        Period.ending("03012024", 2),
        [date(2024, 5, 5), DAY, date(2023, 1, 1), DAY],
    ):
        selected = listing.filter_by_date(objects, "transactions", dates)
        assert collect_rows(selected.select("path", "file_date")) == [
            ("my_net/transactions/2024-01-02/part.csv", DAY)
        ]


def test_daily_coverage_counts_empty_files_on_disk(spark, bucket):
    files = {"part.csv": "four", "empty.csv": "", "_SUCCESS": ""}
    objects = listing.list_files(
        spark,
        bucket({f"transactions/{DAY}/{name}": text for name, text in files.items()}),
    )
    coverage = listing.compute_daily_coverage(
        objects, "", Period.ending(DAY, 1), ["transactions"]
    )
    assert collect_rows(coverage.select("n_objects", "n_empty", "total_bytes")) == [
        (3, 2, 4)
    ]


def test_unknown_layout_is_rejected(table):
    with pytest.raises(ValueError, match="unknown layout"):
        listing.filter_by_date(
            table([], "path string"), "blocks", Period.ending(DAY, 1)
        )
