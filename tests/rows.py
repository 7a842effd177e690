"""Helpers for building raw test tables from default rows with per-test overrides."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from boxtally.sources.tables import COLUMN_TYPES, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

FIRST_FETCH = datetime(2025, 3, 1, 4, 5)
SECOND_FETCH = datetime(2025, 4, 25, 4, 5)
THIRD_FETCH = datetime(2025, 6, 25, 4, 5)

_GAME = {
    "league_id": 1,
    "season_year": "2024-25",
    "season_type": "Regular Season",
    "game_date": date(2024, 11, 1),
    "pts": 10,
    "fetched_at": FIRST_FETCH,
}


def snapshot(
    title: str | None, worldwide: str | None = "$100", day: int = 1, **overrides
) -> dict:
    """Build a 2025 chart snapshot row scraped on the given day of January."""
    return {
        "release_group": title,
        "worldwide": worldwide,
        "domestic": worldwide,
        "foreign_gross": "-",
        "release_year": 2025,
        "scraped_date": date(2025, 1, day),
        "landed_at": datetime(2025, 1, day, 3),
        **overrides,
    }


def chart_run(
    title: str, release_date: date, num_days: int, total_gross: float, half_life: float
) -> list[dict]:
    """Build daily snapshots of a title whose gap to `total_gross` halves every `half_life` days."""
    grosses = (
        round(total_gross * (1 - 0.5 ** ((day + 1) / half_life)))
        for day in range(num_days)
    )
    return [
        snapshot(title, f"${gross:,}", scraped_date=release_date + timedelta(day))
        for day, gross in enumerate(grosses)
    ]


def team_line(game_id: int, team_id: int, **overrides) -> dict:
    return {"game_id": game_id, "team_id": team_id, **_GAME, **overrides}


def player_line(game_id: int, player_id: int, **overrides) -> dict:
    row = {"game_id": game_id, "player_id": player_id, "team_id": 1, "mins": 20.0}
    return {**row, **_GAME, **overrides}


def index_entry(person_id: int, **overrides) -> dict:
    return {
        "person_id": person_id,
        "season_year": "2024-25",
        "fetched_at": FIRST_FETCH,
        **overrides,
    }


def response(response_id: int, body: str | None, **overrides) -> dict:
    """Build a first-attempt team game logs API response with its own request ID."""
    return {
        "response_id": response_id,
        "request_id": response_id,
        "attempt": 1,
        "endpoint": "teamgamelogs",
        "season_year": "2024-25",
        "season_type": "Regular Season",
        "received_at": FIRST_FETCH,
        "http_status": 200,
        "body": body,
        **overrides,
    }


def write_parquet_file(path: Path, columns: dict) -> None:
    """Write a single Parquet file with arbitrary columns."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def read_data_files(folder: str | Path) -> dict[str, bytes]:
    paths = (path for path in Path(folder).rglob("*.parquet") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


def find_changed_folders(
    previous_files: dict[str, bytes], folder: str | Path
) -> set[str]:
    """Return folders whose files differ from an earlier `read_data_files` result."""
    return {
        str(Path(path).parent)
        for path, _ in previous_files.items() ^ read_data_files(folder).items()
    }


def append_table_file(
    data_dir: str | Path, table: str, rows: Iterable[dict | tuple]
) -> None:
    """Append a Parquet file to a raw table. Tuple rows must follow the schema's column order."""
    column_types = COLUMN_TYPES[table]
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in column_types.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    table_dir = Path(table_path(str(data_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"part-{part_number}.parquet"
    )


def write_tables(base_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all raw tables and return the data directory. Unspecified tables are empty."""
    for table in COLUMN_TYPES:
        append_table_file(base_dir / "tables", table, tables.pop(table, ()))
    assert not tables
    return str(base_dir / "tables")
