"""Generators for small random edge-case tables with key collisions, ties and malformed text.

All data is synthetic, including the malformed money strings and JSON. Only the raw tables'
invariants hold: keys are never null, and rows that share a key within a fetch are exact duplicates.
"""

from __future__ import annotations

import json
from datetime import date, datetime, time, timedelta
from random import Random

from boxtally.plans.lake.responses import RECORD_FIELDS
from boxtally.plans.mart.sheets import WORKSHEETS
from boxtally.sources.tables import BOX_SCORE_COUNTS
from tests.rows import FIRST_FETCH, SECOND_FETCH, THIRD_FETCH

TITLES = [
    *(f"Film {letter}" for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    *("", " ", "nan", "None", "film a", "Film A ", "#1", "back\\slash", "tab\tstop"),
    *(
        'Say "when", please',
        "Two\nlines",
        "Carriage\rreturn",
        "Both\r\nends",
        "Émile",
        "😀",
        "～",
    ),
]
MONEY_STRINGS = [
    *(
        None,
        "",
        "-",
        "$",
        "$0",
        "$0",
        "$-5",
        "$12.50",
        "$ 7 ",
        "$1e3",
        "1234",
        "US$5",
        "$1.2M",
    ),
    *(
        "$2,147,483,647",
        "$2,147,483,648",
        "$-2,147,483,649",
        "$9,007,199,254,740,993",
        "$1e30",
    ),
    *(
        "$500",
        "$500",
        "$999,999",
        "$1,000,000",
        "$10,000,000",
        "$120,000,000",
        "€1,000,000,000",
    ),
]
NUMBERS = [
    "",
    "",
    "-5",
    "0",
    "500",
    "12.5",
    "-0.5",
    "1e3",
    " 8 ",
    "1,234",
    "$5",
    "3000000000",
]
DATES = [
    "",
    "2025",
    "2025-01-31",
    "2025/1/31",
    "2025-04-02 10:00",
    "2025-02-30",
    "2026-01-01",
]
MULTIPLIERS = ["", "0", "1.1", "2", "0.5", "-1", " 3 ", "inf", "nan", "2x", "1f"]
RULE_TYPES = ["exclusion", "movie", "movie", "Movie", ""]
COUNTS = [None, -1, *range(4), *range(4), 10, 12]
ROUNDS = ["1", "1", "2", "3", "03", "3.0", ""]
SEASONS = ["1945-46", "1999-00", "2023-24", *["2024-25"] * 3, "2025-26", "2024-26", ""]
SEASON_TYPES = ["Regular Season"] * 4 + ["Playoffs"] * 2 + ["Pre Season", "playoffs"]
FETCH_TIMES = [
    FIRST_FETCH,
    datetime(2025, 4, 1),
    SECOND_FETCH,
    THIRD_FETCH.replace(microsecond=7),
]
JSON_VALUES = [
    *(None, True, 101, 101.0, 0.25, 2**31, 2**63, "", "7", "W", [1], {"TOWN": "A"}),
    *("2024-10-22", "2024-10-22T00:00:00", "2024-02-30T00:00:00"),
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '{"error": 1}',
    '[{"PTS": 1}',
    "[{}] x",
    "[1]",
    "[null]",
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    choice = rng.choice
    team_logs, player_logs = _generate_game_logs(rng)
    tables = {
        "chart_snapshots": [_generate_snapshot(rng) for _ in range(900)],
        "draft_picks": [
            (
                choice(ROUNDS),
                choice([*map(str, range(1, 30)), "007", "", "x", "-1", "9" * 19]),
                choice(
                    ["Ann", "ann", "Bo", "Cy", "Di", "Eli", "Flo", "Gus", "None", ""]
                ),
                title,
            )
            for title in ["", *rng.choices(TITLES, k=45)]
        ],
        "movie_ratings": [
            (
                choice(TITLES),
                choice(["", " ", "PG", " pg", "R", "nan"]),
                choice(
                    ["", " , ", "Drama", "drama , Comedy,,DRAMA", "Unknown", "None"]
                ),
            )
            for _ in range(35)
        ],
        "manual_adds": [
            ("Film Z", "", "", "", "2025-01-31"),
            ("Film Z", "-5", "", "", "2025-01-31"),
            *(
                (
                    choice([*TITLES[::6], "Unlisted"]),
                    *rng.choices(NUMBERS, k=3),
                    choice(DATES),
                )
                for _ in range(14)
            ),
        ],
        "draft_rules": [
            *(
                (choice(RULE_TYPES), choice(TITLES), choice(MULTIPLIERS))
                for _ in range(30)
            ),
            *(("round", choice(ROUNDS), choice(MULTIPLIERS)) for _ in range(5)),
        ],
        "team_game_logs": team_logs,
        "player_game_logs": player_logs,
        "player_index": _generate_player_index(rng),
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
    return {
        **tables,
        "sheet_exports": _generate_exports(rng),
        "stats_responses": _generate_responses(rng),
    }


def _generate_snapshot(rng: Random) -> dict:
    scraped_date = date(2025, 1, 25) + timedelta(
        rng.choice([*range(9), 12, 13, 23, 24, 65, 66, 67, 82])
    )
    delay = timedelta(rng.choice([-1, 0, 0, 0, 1, 30]), rng.choice([0, 9000]))
    return {
        "release_group": rng.choice([None, *TITLES, *TITLES[1:3] * 4]),
        **dict(
            zip(
                ("worldwide", "domestic", "foreign_gross"),
                rng.choices(MONEY_STRINGS, k=3),
            )
        ),
        "release_year": rng.choices([2023, 2024, 2025], [1, 12, 37])[0],
        "scraped_date": scraped_date,
        "landed_at": datetime.combine(scraped_date, time()) + delay,
    }


def _generate_game_logs(rng: Random) -> tuple[list[dict], list[dict]]:
    choice = rng.choice

    def generate_game_attributes() -> dict:
        return {
            "league_id": choice([1, 1, 1, 2]),
            "season_year": choice(SEASONS),
            "season_type": choice(SEASON_TYPES),
            "game_date": date(2024, 11, 1) + timedelta(rng.randrange(25)),
        }

    def generate_versions(base_row: dict) -> list[dict]:
        """Return one version per fetch. Later fetches may correct any value, even the season."""
        return [
            {
                **base_row,
                **(generate_game_attributes() if rng.random() < 0.05 else {}),
                **{name: choice(COUNTS) for name in BOX_SCORE_COUNTS},
                "mins": choice(
                    [None, 0.0, float("nan"), float("inf"), *[12.5, 30.25, 41.0] * 8]
                ),
                "wl": choice([None, "w", *"WWWLLL"]),
                "fetched_at": fetched_at,
            }
            for fetched_at in rng.sample(FETCH_TIMES, choice([1, 1, 2, 3]))
        ]

    team_logs, player_logs = [], []
    for game_id in range(260):
        game = {"game_id": game_id, **generate_game_attributes()}
        team_ids = rng.sample(range(1, 6), choice([1, 3, *[2] * 10]))
        for team_id, matchup in zip(team_ids, ["A vs. B", "B @ A", "C @ A"]):
            matchup = choice([None, "A vs. B @ C", *[matchup] * 15])
            team_logs += generate_versions(
                {**game, "team_id": team_id, "matchup": matchup}
            )
        for player_id in {1, *rng.sample(range(1, 13), 3)} if game_id % 9 else ():
            name = choice([None, "", "Zoë"])
            team_id = choice([*team_ids * 6, 9])
            player_logs += generate_versions(
                {
                    **game,
                    "player_id": player_id,
                    "player_name": name,
                    "team_id": team_id,
                }
            )
    return team_logs, player_logs


def _generate_player_index(rng: Random) -> list[dict]:
    choice = rng.choice
    return [
        {
            "person_id": person_id,
            "season_year": season_year,
            "player_last_name": choice([None, *TITLES]),
            "team_id": choice([None, 2**63 - 1]),
            "jersey_number": choice([None, "", "0", "00"]),
            "height": choice([None, "", "6-7", "6-11", "6-7\n", "10-1", "6'7", "201"]),
            "draft_year": choice([None, 2001]),
            "fetched_at": fetched_at,
        }
        for person_id in range(3, 16)
        for season_year in rng.sample(sorted(set(SEASONS)), 3)
        for fetched_at in rng.sample(FETCH_TIMES, 2)
    ]


def _generate_exports(rng: Random) -> list[tuple]:
    rows = []
    for export_id in range(60):
        worksheet = rng.choice(list(WORKSHEETS))
        header = [
            rng.choice([name, name.upper()]) for name in WORKSHEETS[worksheet].headers
        ]
        header += rng.choice([[], [], ["notes"], [None], [None, ""], header[:1]])
        rng.shuffle(header)
        if rng.random() < 0.1:
            header[0] = f" {header[0]}"
        sheet_rows = [header]
        for _ in range(rng.randrange(5)):
            sheet_rows.append(
                rng.choices([None, *TITLES], k=len(header) - (rng.random() < 0.05))
            )
        tab_name = rng.choice([worksheet] * 9 + ["Notes"])
        first_row_no = rng.choice([1] * 9 + [2])
        rows += [
            (export_id, row_no, tab_name, cells)
            for row_no, cells in enumerate(sheet_rows, first_row_no)
        ]
    return rows


def _generate_responses(rng: Random) -> list[dict]:
    choice = rng.choice
    fields = sorted(
        {"pts", *(name.upper() for names in RECORD_FIELDS.values() for name in names)}
    )
    rows = []
    for request_id in range(70):
        request = {
            "request_id": request_id,
            "endpoint": choice(
                [dataset.name for dataset in RECORD_FIELDS] * 3 + ["TeamGameLogs"]
            ),
            "season_year": choice(SEASONS),
            "season_type": choice([None, *SEASON_TYPES]),
        }
        for attempt in rng.sample(range(1, 5), choice([1, 2, 3])):
            records = [
                {
                    field: choice(JSON_VALUES)
                    for field in rng.sample(fields, choice([0, 6, 15]))
                }
                for _ in range(rng.randrange(4))
            ]
            response = {
                "response_id": len(rows),
                "attempt": attempt,
                "received_at": FIRST_FETCH + timedelta(minutes=attempt),
                "http_status": choice([None, 500, *[200] * 8]),
                "body": (
                    json.dumps(records)
                    if rng.random() < 0.7
                    else choice(MALFORMED_BODIES)
                ),
            }
            rows.append({**request, **response})
    return rows
