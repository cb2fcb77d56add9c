"""Edge-case source tables that still satisfy their schemas and key constraints.

All values, including the malformed CSV lines, are synthetic test data.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.sources.schemas import OUTCOME_TABLES, SCHEMAS

_ROW_COUNTS = {
    "train_main": 700,
    "test_main": 220,
    "credit_history": 700,
    "credit_history_monthly": 1500,
    "prior_apps": 700,
    "pos_balance": 1800,
    "inst_records": 4000,
    "cc_balance": 600,
    **dict.fromkeys(OUTCOME_TABLES, 300),
}
# IDs include negative values and values beyond 32 bits. Train and test applicant IDs are interleaved.
_IDS = {
    "sk_id_curr": [(number - 300) * 9_000_001 for number in range(1000)],
    "sk_id_bureau": list(range(20_000_000_000, 20_000_000_760)),
    "sk_id_prev": list(range(50_000_000_000, 50_000_000_760)),
}
_EDGE_CASE_TEXTS = [
    "nan",
    "",
    "a,b",
    "a:b",
    "A,b",
    'say "x"',
    "tick`.dot",
    "${env:HOME}",
    "é",
    "é",
    "😀",
    "￮",
]
_TEXTS = {
    "code_gender": ["F", "M", "XNA", "xna"],
    "flag_own_car": ["Y", "N"],
    "flag_own_realty": ["Y", "N"],
    "name_family_status": ["Wed", "Unknown", "unknown"],
    "organization_type": [
        "XNA",
        "Clinic",
        "Clinic ",
        "back\\slash'",
        "two\nlines",
        "long " * 400,
        *_EDGE_CASE_TEXTS,
    ],
    "credit_active": ["Active", "Active", "Closed", "active", "Closed "],
    "credit_type": ["amt_annuity", *_EDGE_CASE_TEXTS],
    "status": ["current", "CURRENT", "late_30", "settled"],
    "name_contract_status": [
        "Approved",
        "Approved",
        "Refused",
        "APPROVED",
        " Refused",
        "nan",
    ],
}
_DAYS = [
    0,
    -1,
    -29,
    -30,
    -31,
    -90,
    -120,
    -365,
    -366,
    -729,
    -730,
    -40000,
    -40001,
    12,
    365243,
]
_MONTHS = [0, -1, -2, -3, -4, -5, -12, -13, -24, -25, -36, -37, 3, 90]
_AMOUNTS = [0.0, -0.0, -1.0, 1.0, 0.1, 12.5, 999.75, 25_000.0]

_VALID_RECORD = [
    "20000000001",
    "9000001",
    "-10",
    "0",
    "1",
    *["1.5"] * 9,
    "Active",
    "unit A",
    "Shop",
]
_FIELD_VARIANTS = {
    0: [
        "",
        "NA",
        "+20000000002",
        "9223372036854775807",
        "9223372036854775808",
        "7.0",
        '"20000000003"',
        "٣",
    ],
    1: ["null", " 5"],
    2: ["2147483647", "2147483648", "-2147483648", "1e2", "N/A", '""', "007"],
    8: [
        "0",
        "-0.0",
        "1e400",
        "1E-3",
        "Infinity",
        "NaN",
        "nan",
        " NAN ",
        " 2",
        "2.",
        ".5",
        "1d",
        "0x10",
        "2\n",
    ],
    9: ["NaN", "x", "", " 3 ", "+4.5e1", '"6"'],
    16: [
        '"a,b"',
        '"say ""x"""',
        '""""',
        '"None"',
        " none ",
        'a"b',
        '"a"b',
        '"open',
        "é😀",
        "x,extra",
        "z" * 9000,
    ],
}


def make_csv_lines() -> list[str]:
    variants = [
        [*_VALID_RECORD[:i], value, *_VALID_RECORD[i + 1 :]]
        for i, values in _FIELD_VARIANTS.items()
        for value in values
    ]
    header = ",".join(SCHEMAS["credit_history"].names).upper()
    return [
        header,
        "",
        " ",
        ",",
        ",".join(_VALID_RECORD[:9]),
        *map(",".join, [_VALID_RECORD, *variants, _VALID_RECORD]),
    ]


def _get_candidate_values(field: pa.Field, rng: Random) -> list:
    if field.name in _IDS:
        sampled_ids = rng.sample(_IDS[field.name], 200)
        return sampled_ids + [_IDS[field.name][2]] * 100
    if field.type == pa.string():
        values = _TEXTS.get(field.name, ["XNA", "one", "One", "two [2]"])
    elif field.name == "target" or field.name.startswith("flag_"):
        values = [0, 0, 1]
    elif field.name.startswith("ext_"):
        values = [0.0, -0.0, *[0.4] * 100, *(rng.random() for _ in range(200))]
    elif field.name.startswith("days_"):
        values = _DAYS
    else:
        values = _MONTHS if field.type == pa.int32() else _AMOUNTS
    return (
        values
        if field.name == "days_birth"
        else [*values, *[None] * (1 + len(values) // 5)]
    )


def _table(name: str, rng: Random) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[name])
    num_rows = _ROW_COUNTS[name]
    columns = {
        field.name: rng.choices(_get_candidate_values(field, rng), k=num_rows)
        for field in schema
    }
    for field in schema:
        values = columns[field.name]
        values[-20:] = values[:20]
        if None in values:
            values[30:35] = [None] * 5
    key_column = schema.names[0]
    if key_column == "sk_id_curr":
        columns[key_column] = [
            applicant_id
            for i, applicant_id in enumerate(_IDS[key_column])
            if (i % 4 == 0) == (name == "test_main")
        ][:num_rows]
    elif name not in OUTCOME_TABLES:
        columns[key_column] = _IDS.get(key_column, range(1, 3 * num_rows, 3))[:num_rows]
    return pa.table(columns, schema).take(rng.sample(range(num_rows), num_rows))


@cache
def awkward() -> dict[str, pa.Table]:
    rng, lines = Random(7), make_csv_lines()
    file_names = rng.choices(["a.csv", "A.csv"], k=len(lines))
    dates = [
        None,
        datetime(2001, 8, 9),
        datetime(2001, 7, 2, 23),
        datetime(2001, 7, 1, 23),
        datetime(1999, 1, 1),
    ]
    return {
        **{name: _table(name, rng) for name in _ROW_COUNTS},
        "credit_csv_lines": pa.table(
            {"row_no": range(len(lines)), "file_name": file_names, "csv_line": lines}
        ),
        "customer": pa.table({"c_custkey": range(30)}),
        "orders": pa.table(
            {
                "o_custkey": rng.choices([None, *range(5, 35)], k=90),
                "o_totalprice": rng.choices(
                    [None, float("nan"), 0.0, 10.5, 200.0], k=90
                ),
                "o_orderdate": rng.choices(dates, k=90),
            }
        ),
    }


def write(tables: Mapping[str, pa.Table], folder: Path) -> str:
    folder.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
