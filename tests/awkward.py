"""Small edge-case tables with boundary dates, missing values, duplicates and hot keys.

All rows are synthetic test data, including the deliberately corrupted text.
"""

import math
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clipwise import schemas

DISCOUNTS = [
    *(
        "30:5",
        "40:15",
        "200:5",
        "5:20",
        "29.9:4.5",
        "1000:1001",
        "25:0",
        " 30:5 ",
        "0.95",
        "7",
    ),
    *("null", "null ", "0,85"),
    *(
        None,
        "",
        " ",
        "0:5",
        "0.0:5",
        "50:",
        ":5",
        "20:5:1",
        "1e2",
        "-0.5",
        ".5",
        "5.",
        "NULL",
    ),
    *(
        "30:5\n",
        "\t30:5",
        "30 : 5",
        "30：5",
        "٣٠:٥",
        "满60减8",
        'a,"b"\r\nc\\',
        "\r",
        '"',
        '""',
        "#",
    ),
]
VALID_LINES = [
    "1,2,3,30:5,4,20160101,20160116",
    "1,2,null,null,null,null,20160229\r",
    "1,2,3,,-1,20160101,null",
    '007,999999999999999999,3, "x\r ,999999999,00010101,99991231',
    "1,2,3,NULL,-0,15821010,null",
    "1,2,null,null,null,null,null",
]
MALFORMED_LINES = {
    "user_id,merchant_id,coupon_id,discount_rate,distance,date_received,date_used": "bad user_id",
    "1,2,3,30:5,4,20160101": "wrong number of fields",
    "1,2,3,30:5,4,20160101,null,": "wrong number of fields",
    "1;2;3;30:5;4;20160101;null": "wrong number of fields",
    " ": "wrong number of fields",
    "\r\r": "wrong number of fields",
    "null,2,3,30:5,4,20160101,null": "bad user_id",
    "１,2,3,30:5,4,20160101,null": "bad user_id",
    "1\n,2,3,30:5,4,20160101,null": "bad user_id",
    "1, 2,3,30:5,4,20160101,null": "bad merchant_id",
    "1,1234567890123456789,3,30:5,4,20160101,null": "bad merchant_id",
    "1,2,NULL,30:5,4,20160101,null": "bad coupon_id",
    "1,2,3,30:5,,20160101,null": "bad distance",
    "1,2,3,30:5,+4,20160101,null": "bad distance",
    "1,2,3,30:5,1234567890,20160101,null": "bad distance",
    "1,2,3,30:5,4,20150229,null": "bad date_received",
    "1,2,3,30:5,4,2016-01-01,null": "bad date_received",
    "1,2,3,30:5,4,00000101,null": "bad date_received",
    "1,2,3,30:5,4,20160101,20161301": "bad date_used",
    "1,2,3,30:5,4,20160101,20160116\r\r": "bad date_used",
}
BLANK_LINES = [None, "", "\r"]
FEATURE_TEXTS = [
    "user_id,label,a,day_gap_after,b c\n"
    "1,0,1.5,3,-2e3\n1,0,1.5,3,-2e3\n\n2,1,inf,,nan\n3,1,1e999,,+.5",
    "label,,user_id,客流.avg\r\n1,7,5,n/a\r\n\r\n"
    "label,,user_id,客流.avg\r\n2,7,5,1\r\n1,7\r\n0,1d,5, 1\r\n",
    None,
    "",
    "user_id,label,a",
    "user_id,a\n1,2",
    "user_id,Label,a\n1,0,2",
    "user_id,label,a,a\n1,0,2,3",
    "user_id,label\n1,0\n",
]

_SPLIT_BOUNDARIES = [(2, 1), (3, 15), (4, 1), (4, 15), (5, 1), (5, 15), (6, 15), (7, 1)]
_BOUNDARY_DATES = [
    date(2016, *boundary) + timedelta(days)
    for boundary in _SPLIT_BOUNDARIES
    for days in (-90, -14, -1, 0, 1)
]
_SCORES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 0.5, 0.5, -3.0, 2.5]


def generate_log_rows(rng: Random, count: int) -> list[tuple]:
    """Generate ``count`` random events plus ``count // 2`` duplicates of one fixed event."""
    rows = []
    for _ in range(count):
        date_received = rng.choice(_BOUNDARY_DATES)
        date_used = date_received + timedelta(rng.choice([-2, 0, 15, 16]))
        rows.append(
            (
                rng.choice([1, 2**62, -5, rng.randrange(count // 4)]),
                rng.choice([1, 2**40, rng.randrange(count // 10)]),
                rng.choice([None, None, 1, 2, rng.randrange(500)]),
                rng.choice(DISCOUNTS),
                rng.choice([None, -1, 0, 5, 99]),
                rng.choice([None, date_received, date_received, date_received]),
                rng.choice([None, date_used, rng.choice(_BOUNDARY_DATES)]),
            )
        )
    return rows + [(1, 1, 1, "30:5", 0, date(2016, 3, 20), date(2016, 3, 21))] * (
        count // 2
    )


def write_tables(data_dir: Path, empty: bool = False) -> str:
    """Write the edge-case tables to ``data_dir``, with no rows if ``empty`` is set."""
    rng = Random(7)
    cold_start_rows = [
        (user_id, merchant_id, None, None, None, None)
        for user_id in (1, -9)
        for merchant_id in (1, -9)
    ]
    texts = [*VALID_LINES, *MALFORMED_LINES, *BLANK_LINES]
    log_files = [texts, VALID_LINES * 2, BLANK_LINES, texts[::-1]]
    candidate_files = [
        [text and text.rpartition(",")[0] for text in lines] for lines in log_files
    ]
    scores = [
        (
            rng.choice(["a", "a", "A", "a ", ""]),
            rng.choice([1, rng.randrange(40)]),
            rng.randrange(30),
            rng.choice([None, 1, rng.randrange(50)]),
            rng.choice(_BOUNDARY_DATES[:5]),
            rng.choice([None, 0, 0, 1, 1, 2]),
            rng.choice([rng.choice(_SCORES), rng.random()]),
        )
        for _ in range(900)
    ]
    scores += [
        ("flat", 1, 1, None, _BOUNDARY_DATES[0], label, 0.25) for label in (0, 1, 1)
    ] * 100
    scores += [("hopeful", 1, 1, 1, _BOUNDARY_DATES[0], 1, 0.1 * i) for i in range(3)]
    scores += [("unjudged", 1, 1, 1, _BOUNDARY_DATES[0], None, 0.9)]
    tables = {
        "coupon_log": (schemas.LOG, generate_log_rows(rng, 1200)),
        "candidates": (
            schemas.CANDIDATES,
            [row[:6] for row in generate_log_rows(rng, 200)] + cold_start_rows,
        ),
        "log_lines": (schemas.DELIVERED_LINES, _make_delivered_lines(log_files)),
        "candidate_lines": (
            schemas.DELIVERED_LINES,
            _make_delivered_lines(candidate_files),
        ),
        "past_scores": (schemas.PAST_SCORES, scores),
        "feature_files": (
            schemas.layout(file_id=schemas.LONG, csv_text=schemas.TEXT),
            list(enumerate(FEATURE_TEXTS)),
        ),
    }
    for name, (schema, rows) in tables.items():
        records = (
            [] if empty else [dict(zip(schema.names, row, strict=True)) for row in rows]
        )
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _make_delivered_lines(files: list[list]) -> list[tuple]:
    """Build numbered line records, with every other line redelivered twice."""
    lines = [
        (file_id, line_no, date(2016, 3, 1) + timedelta(7 * file_id), text)
        for file_id, texts in enumerate(files)
        for line_no, text in enumerate(texts, 1)
    ]
    return lines + lines[::2] * 2
