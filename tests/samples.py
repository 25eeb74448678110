"""Builders for small test datasets. All codes, values and malformed lines are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridhouse.feeds import ACTUAL_LOAD, FEEDS, GENERATION, OUTPUT_MEASURES, Feed
from gridhouse.functions.time import DAY, HOUR, MICROSECOND
from gridhouse.session import create_literal_df
from gridhouse.sources.dataset import SCHEMAS
from gridhouse.sources.responses import RESPONSE_SCHEMA

GENERATION_LABELS = [name.replace("_", " ").title() for name in GENERATION.measures]

_FIRST_DAY = datetime(2024, 3, 18)
_LAST_DAY = datetime(2024, 4, 3)
_REGULAR_AREAS = ("DE", "FR", "FR_W3", "FI", "ZZ_1")
_EDGE_CASE_AREAS = ("fr", "", " DE", "a/b=%20é", "𝔸", None)


def parse_ts(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def make_landed_row(
    code: str | None,
    ts: datetime | None,
    *measures: float | None,
    imported: date | None = None,
) -> tuple:
    """Build a landing zone row whose partition date is `imported`, or the date of `ts` if unset."""
    partition_date = imported or ts
    return (
        ts,
        code,
        *measures,
        partition_date.year,
        partition_date.month,
        partition_date.day,
    )


def landed(spark: SparkSession, feed: Feed, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `make_landed_row` tuples."""
    return create_literal_df(spark, rows, feed.landed_schema)


def readings(
    spark: SparkSession, rows: Iterable[tuple], feed: Feed = ACTUAL_LOAD
) -> DataFrame:
    """Create a DataFrame from tuples of area code, timestamp and the feed's measures."""
    fields = [feed.file_schema[name] for name in feed.staged_columns]
    return create_literal_df(spark, rows, StructType(fields))


def make_response(
    response_id: int,
    code: str,
    day: date,
    values: Sequence[float | None],
    feed: Feed = ACTUAL_LOAD,
    fetched_hour: int | None = None,
    failure: str | None = None,
    headers: Sequence[str] | None = None,
) -> tuple:
    """Build a response row with one hourly point per value. A point's n-th reading is value + n."""
    start = datetime.combine(day, datetime.min.time())
    headers = list(headers or feed.labels or GENERATION_LABELS)
    points = [
        {
            "ts": start + feed.day_offset * DAY + hour * HOUR,
            "readings": [
                None if value is None else value + n for n in range(len(headers))
            ],
        }
        for hour, value in enumerate(values)
    ]
    fetched_at = start + (response_id if fetched_hour is None else fetched_hour) * HOUR
    body = (None, None) if failure else (headers, points)
    return (response_id, 1, feed.name, code, day, fetched_at, failure, *body)


def responses(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a DataFrame from `make_response` tuples."""
    return create_literal_df(spark, rows, RESPONSE_SCHEMA)


def data_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Map the relative path of each Parquet file under `directory` to its modification time."""
    files = Path(directory).rglob("*.parquet")
    return {str(file.relative_to(directory)): file.stat().st_mtime_ns for file in files}


def write_dataset(directory: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a dataset as Parquet files. Omitted tables are empty, except for the lookup tables."""
    for name, schema in SCHEMAS.items():
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        rows = (_make_lookup_tables() | tables).get(name, [])
        records = [dict(zip(struct.names, row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, to_arrow_schema(struct))
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Build tables with duplicates, ties, nulls, gaps, unusual codes and extreme timestamps."""
    rng = random.Random(seed)
    runs = _make_edge_case_runs()
    return {
        **{f"raw_{feed.name}": _make_edge_case_feed(feed, rng) for feed in FEEDS},
        "scheduled_runs": runs,
        "run_installations": [(run[0], run[0] // 9 % 3) for run in runs if run[0] % 11],
        "responses": list(_make_edge_case_responses(runs, rng)),
        "holiday_lines": list(enumerate(_HOLIDAY_LINES, start=1)),
    }


_HOLIDAY_LINES = (
    "country,holiday_date,holiday_name",
    "DE,2024-03-29,Mill Day",
    "DE,2024-03-29,Mill Day",
    'DE,2024-03-22,"Salt, Wind and ""Rope"""',
    'FR,2024-04-01,"Unclosed',
    'FR,2024-03-31,Stray " quote',
    '"FI","2024-03-25",""',
    "FI,2024-03-26,Ημέρα ",
    "fi,2024-03-27,",
    ",2024-03-28,No country",
    '"",2024-03-28,No country',
    "DE,2024-02-30,No such day",
    "DE,2024-3-19,Short date",
    "DE,2024-03-20",
    "DE,2024-03-21,Too,many",
    'IT,2024-05-01,"' + 'long ""name"" ' * 3000 + '"',
    "",
    None,
)


def _make_lookup_tables() -> dict[str, list[tuple]]:
    production_types = zip(GENERATION.measures, GENERATION_LABELS, strict=True)
    return {
        "countries": [
            ("DE", "Europe/Berlin", "central"),
            ("FR", "Europe/Paris", "central"),
            ("FI", "Asia/Kathmandu", "north"),
            ("PT", "Europe/Lisbon", "south"),
        ],
        "production_types": [
            (
                name,
                label,
                i,
                name in OUTPUT_MEASURES,
                i % 2 == 0,
                None if i % 5 == 0 else i * 9,
            )
            for i, (name, label) in enumerate(production_types, start=1)
        ],
    }


def _make_edge_case_timestamps(
    rng: random.Random,
) -> Iterator[tuple[str | None, datetime]]:
    for code in _REGULAR_AREAS:
        ts = _FIRST_DAY
        while ts < _LAST_DAY + 5 * HOUR:
            yield code, ts
            if code == "DE" and rng.random() < 0.3:
                yield code, ts + rng.choice([MICROSECOND, HOUR / 2, HOUR - MICROSECOND])
            has_gap = not code.startswith("FR") and rng.random() < 0.02
            ts += HOUR * (rng.choice([2, 7, 8, 55]) if has_gap else 1)
    for code in _EDGE_CASE_AREAS:
        for step in range(8):
            yield code, parse_ts("2024-03-31 01:00") + step * HOUR / 2
    start_times = {
        "NO": "1678-01-01 22:00:00.25",
        "PT": "1969-12-31 21:59:59.5",
        "NL": "2021-01-03 22:00",
        "IT": "2261-12-30 22:00",
    }
    for code, start in start_times.items():
        for step in range(5):
            yield code, parse_ts(start) + step * HOUR


def _make_edge_case_feed(feed: Feed, rng: random.Random) -> list[tuple]:
    def make_measures(code: str | None, ts: datetime) -> list[float | None]:
        if len(feed.measures) > 1:
            is_low_output = ts.day in (20, 21)
            values = [None, 0.0, -0.0, -1.0, 2.0] + (
                [] if is_low_output else [40.0, 90.0, 250.5]
            )
            return [rng.choice(values) for _ in feed.measures]
        if code == "FR_W3" and parse_ts("2024-03-22 20:00") <= ts <= parse_ts(
            "2024-03-25 03:00"
        ):
            return [777.0]
        noise = (
            0 if code in ("FR", "FR_W3") and ts.day == 19 else rng.randrange(-90, 90)
        )
        return [float(round(1000 + 300 * math.sin(ts.hour / 4)) + noise)]

    rows = []
    for code, ts in _make_edge_case_timestamps(rng):
        scheduled_at = min(max(ts, _FIRST_DAY), _LAST_DAY) - feed.day_offset * DAY
        values = make_measures(code, ts)
        rows.append(make_landed_row(code, ts, *values, imported=scheduled_at))
        while ts.day != 19 and rng.random() < 0.1:
            factor = rng.choice(
                [1, 1, 1, 1, 1, 1.25, 0.75, None, rng.choice([0, -1, 10])]
            )
            revised = [
                None if None in (value, factor) else value * factor for value in values
            ]
            imported_at = min(
                scheduled_at + rng.choice([-1, 0, 0, 1, 2, 12]) * DAY, _LAST_DAY
            )
            if factor is None:
                imported_at = max(imported_at, parse_ts("2024-03-30"))
            rows.append(make_landed_row(code, ts, *revised, imported=imported_at))
    null_key_rows = [
        make_landed_row(code, None, *values, imported=_LAST_DAY)
        for code in ("DE", None)
    ]
    rows += null_key_rows * 2
    rng.shuffle(rows)
    return rows


def _make_edge_case_runs() -> list[tuple]:
    code_lists = (
        "DE,FR",
        " DE , fr,,FR,DE",
        "FI,ZZ_1,a/b=%20é,SE",
        "DE,\tFR,SE",
        None,
        "",
    )
    runs = [
        (job, ds, parse_ts(ds) + 5 * i * HOUR, codes)
        for job in ("actual_load", "generation", "forecasts", "cleanup")
        for ds in ("2024-03-27", "2024-03-31", "2024-04-03")
        for i, codes in enumerate(code_lists)
    ]
    invalid_dates = (
        "2024-02-30",
        "2024-4-1",
        " 2024-04-01",
        "2024-04-01\n",
        "0000-01-01",
        "soon",
    )
    runs += [("forecasts", ds, _LAST_DAY, "NO") for ds in invalid_dates]
    return [(run_id, *run) for run_id, run in enumerate(runs)]


def _make_edge_case_responses(runs: list[tuple], rng: random.Random) -> Iterator[tuple]:
    requests = [
        (run_id, feed, code.strip(), date.fromisoformat(ds), started_at)
        for run_id, job, ds, started_at, codes in runs
        for feed in FEEDS
        if feed.job == job and codes not in (None, "NO")
        for code in codes.split(",")
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    rng.shuffle(requests)
    for response_id, (run_id, feed, code, day, started_at) in enumerate(requests):
        headers = list(feed.labels or GENERATION_LABELS)
        variants = [
            None,
            [],
            headers[1:],
            headers[::-1],
            [None, *headers],
            headers + headers[:1],
        ]
        headers = rng.choice(
            [headers] * 6 + variants + [[label.lower() for label in headers]]
        )
        start = datetime.combine(day, datetime.min.time()) + feed.day_offset * DAY
        timestamps = [None, start - MICROSECOND, start + DAY - MICROSECOND, start + DAY]
        timestamps += [start + hour * HOUR for hour in range(4)]
        points = [
            {
                "ts": rng.choice(timestamps),
                "readings": rng.choices(
                    [None, 1.0, 2.0], k=len(headers or "x") - rng.randrange(2)
                ),
            }
            for _ in range(rng.randrange(7))
        ]
        points = rng.choice(
            [points] * 8 + [None, [None, {"ts": start, "readings": None}, *points]]
        )
        failure = rng.choice([None, None, None, "timeout", ""])
        fetched_at = started_at + timedelta(
            seconds=rng.choice([1.5, 1.5, 30, 18_001.5])
        )
        row = (
            response_id,
            run_id,
            feed.name,
            code,
            day,
            fetched_at,
            failure,
            headers,
            points,
        )
        yield from [row] * rng.choice([1, 1, 1, 2])
