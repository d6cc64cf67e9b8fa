"""Edge-case rows for every standard table. All addresses, malformed lines and malformed JSON are synthetic."""

from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_ADDRESSES = [
    "",
    " ",
    "NA",
    "null",
    "0x0a",
    " 0xAB ",
    "0xab",
    "0xab\t",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "#hash",
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nends",
    "0x" + "a" * 40 + "\n",
    "École",
    "école",
    "école",
    "ｗide",
    "\U0001f98afox",
    "x" * 5000,
]

_LOAD_TIMES = [
    datetime(2022, 12, 16, 23, 59, 59, 999999),
    datetime(2022, 12, 17),
    datetime(2022, 12, 19, 2),
]
_DAYS = [
    None,
    date(2022, 11, 12),
    date(2022, 11, 13),
    date(2022, 11, 30),
    date(2022, 12, 1),
    date(2022, 12, 12),
]
_MIDNIGHT = datetime(2022, 12, 20)
_HEADER = "date_,from_address,to_address,tx_count"
_DAY_FOLDER = "mainnet/daily_data/transactions/2022-12-10"


def _transaction_rows():
    for i, (address, contract) in enumerate(product(EDGE_CASE_ADDRESSES, range(3))):
        day = _DAYS[i % len(_DAYS)]
        load_time = _LOAD_TIMES[i % 5 % len(_LOAD_TIMES)]
        yield day, address, f"shared-{(i // 3 + contract) % 7}", 1 + i % 3, load_time
        yield day, f"user-{contract}", address, 1, load_time
    for count in (None, None, 0, -5, 2**40):
        yield date(2022, 12, 8), "user-0", f"count {count}", count, _LOAD_TIMES[0]
    yield date(2022, 11, 7), "cancels", "shared-0", 4, _LOAD_TIMES[0]
    yield date(2022, 12, 7), "cancels", "shared-0", 4, _LOAD_TIMES[0]
    yield date(2022, 12, 8), "only null receivers", None, 1, _LOAD_TIMES[1]
    yield date(2022, 12, 8), None, "only null senders", 1, _LOAD_TIMES[1]
    yield date(2022, 12, 8), "shared-1", "shared-1", 1, _LOAD_TIMES[1]
    yield date(2022, 12, 8), "shared-1", "shared-2", 1, _LOAD_TIMES[1]
    yield None, None, None, None, _LOAD_TIMES[2]


def _feed_rows():
    minute = timedelta(minutes=1)
    microsecond = timedelta(microseconds=1)
    events = [
        (address, "shared-0", _MIDNIGHT)
        for address in [*EDGE_CASE_ADDRESSES, None, "only null receivers"]
    ]
    for contract in ("shared-1", "shared-2", "shared-3"):
        events += [
            ("early", contract, _MIDNIGHT - microsecond),
            ("on time", contract, _MIDNIGHT + minute - microsecond),
        ]
        events += [("too late", contract, _MIDNIGHT + 2 * minute)]
    events += [
        ("visitor", None, _MIDNIGHT),
        ("visitor", "visitor", _MIDNIGHT + 30 * minute),
    ]
    events += [("visitor", "shared-4", _MIDNIGHT + 60 * minute + microsecond)]
    events += [
        ("user-0", "count -5", _MIDNIGHT + step // 2 * minute) for step in range(120)
    ]
    for i, (sender, receiver, event_time) in enumerate(events):
        row = (
            f"odd-{i}",
            event_time,
            sender,
            receiver,
            _MIDNIGHT + timedelta(hours=2 + i * 7 % 45),
        )
        yield from [row] * (1 + (i % 4 == 0))


def _action_rows():
    payloads = [
        '{"method_name": "go"}',
        ' {"gas": [1, {"a": null}], "method_name": "\\u0067o"} ',
        '{"method_name": "Go"}',
        '{"method_name": ""}',
        '{"method_name": "go"} trailing',
        '{"method_name": "go"}, {"method_name": "go"}',
        '{"method_name": "go"}, {"_hash": 0}]',
        '{"method_name": "go", "gas": 1',
        "{'method_name': 'go'}",
        '[{"method_name": "go"}]',
        '{"inner": {"method_name": "go"}}',
        '{"Method_name": "go"}',
        '{"method_name": ["go"]}',
        '{"method_name": 7}',
        '{"method_name": "7"}',
        '{"method_name": null}',
        '"go"',
        "",
        None,
    ]
    for i, (payload, account_prefix) in enumerate(product(payloads, "ab")):
        row = (
            -1 - i // 2,
            i % 2,
            0,
            f"{account_prefix}{i}.test",
            "app.test",
            "FUNCTION_CALL",
            payload,
        )
        yield from [row, row]


def _export_lines():
    lines = [
        '2022-12-10,"a,b","say ""hi""",1',
        '"2022-12-10","",NA,""',
        "2022-12-10, padded ,back\\,-007",
        ",,,",
        "",
        _HEADER,
        '2022-12-10,a"b,c,1',
        '2022-12-10,"a"b,c,1',
        '2022-12-10, "a",c,1',
        '2022-12-10,a,c,"1',
        "2022-12-10,a,c,1,",
        "2022-02-30,a,c,x",
        "2022-2-3,a,c,1",
        "2022-12-10 ,a,c,1",
        "2022-12-10,a,c,+1",
        "2022-12-10,a,c,١",
        "2022-12-10,a,c," + "9" * 18,
        "2022-12-10,a,c," + "1" * 19,
        '2022-12-10,"' + 'long ""text"",' * 3000 + '",c,1',
        "1999-01-01,,c,1",
    ]
    quoted_header = '"date_","from_address",to_address,tx_count'
    headers = [
        _HEADER,
        quoted_header,
        _HEADER + ",date_",
        _HEADER.upper(),
        '"broken',
        "",
    ]
    for i, header in enumerate(headers):
        for line_number, line in enumerate([header, *lines], start=1):
            yield f"{_DAY_FOLDER}/odd-{i}.csv", line_number, line
    yield f"{_DAY_FOLDER}/no-header.csv", 2, "2022-12-10,a,c,1"
    for path in (
        "top.csv",
        "_hidden/a.csv",
        "12:30/a.csv",
        "résumé 100%/a+b=c/[x]/a.csv",
        f"{_DAY_FOLDER}x/a.csv",
    ):
        yield path, 1, _HEADER


def _object_rows():
    paths = [
        "transactions/2022-12-12",
        "transactions/2022-12-12/",
        "a/transactions/2022-01-01/transactions/2022-12-02/transactions/2022-11-20/f",
        "transactions/transactions/2022-11-13/f",
        "x_transactions/2022-12-01/f",
        "transactions/2022-11-31/f",
        "mainnet/daily_data/transactions/2022-11-12/f",
        "mainnet/daily_data/action_receipt_actions/2022-12-12/transactions/2022-12-11/f",
        "old/mainnet/daily_data/transactions/2022-12-01/f",
        "mainnet/dailyXdata/transactions/2022-12-01/f",
    ]
    return [(path, 2**33, _MIDNIGHT) for path in paths]


def _request_rows():
    wallet_lists = [
        None,
        [],
        [None],
        EDGE_CASE_ADDRESSES,
        ["NA", "NA", None, "unknown", "null"],
    ]
    for i, (wallets, top_k) in enumerate(
        product(wallet_lists, [None, 0, 2, 2**31 - 1])
    ):
        yield from [(-1 - i, _MIDNIGHT + timedelta(hours=i), wallets, top_k)] * 2


def _settings_rows():
    valid_row = [
        "12122022",
        "30",
        ",shared-0,, shared-1,shared-0",
        "99",
        "99",
        "scores",
    ]
    overrides = {
        0: ["29022020", "29022022", "1122022", "12122022\n", "01010000"],
        1: ["0030", "9999", "10000", "-1", " 30"],
        3: ["-0", "100.0", "100.01", "1e2", ".5", " ", "50"],
    }
    variants = [
        [*valid_row[:i], value, *valid_row[i + 1 :]]
        for i, values in overrides.items()
        for value in values
    ]
    return [(-1 - i, *variant) for i, variant in enumerate(variants)]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Copy the standard tables from ``source_dir`` to ``output_dir`` with the edge-case rows appended."""
    edge_case_rows = {
        "tx_daily": _transaction_rows(),
        "tx_feed": _feed_rows(),
        "receipt_actions": _action_rows(),
        "export_lines": _export_lines(),
        "bucket_objects": _object_rows(),
        "wallet_labels": product(
            [None, "NA", "unknown"], [True, False, None], [_MIDNIGHT]
        ),
        "lookup_requests": _request_rows(),
        "blocked_contracts": [(None,), ("0xab",), ("0xab",), ("unused",)],
        "run_settings": _settings_rows(),
    }
    for name, rows in edge_case_rows.items():
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            [dict(zip(source_table.column_names, row, strict=True)) for row in rows],
            source_table.schema,
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            output_dir / f"{name}.parquet",
        )
