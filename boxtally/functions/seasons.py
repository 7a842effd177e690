"""Conversions between the statistics service's basketball season labels and data lake keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    create_map,
    lit,
    right,
    substring,
    try_element_at,
    when,
)

REGULAR_SEASON = "Regular Season"
PLAYOFFS = "Playoffs"

# The season types that are loaded, with their folder names.
SEASON_TYPE_FOLDERS = {REGULAR_SEASON: "regular_season", PLAYOFFS: "playoffs"}


def season_label(start_year: Column) -> Column:
    """Format a start year as a season label, e.g. 1999 becomes '1999-00'."""
    return concat_ws("-", start_year, right((start_year + 1).cast("string"), lit(2)))


def season_start_year(label: Column) -> Column:
    """Return the start year of a season label, or null if it cannot be parsed."""
    return substring(label, 1, 4).try_cast("int")


def season_type_folder(season_type: Column) -> Column:
    """Return the folder name for a season type, or null for types that are not loaded."""
    map_args = [lit(text) for pair in SEASON_TYPE_FOLDERS.items() for text in pair]
    return try_element_at(create_map(*map_args), season_type)


def venue(matchup: Column) -> Column:
    """Return 'home' for a matchup like 'AAAA vs. BBBB', 'away' for 'AAAA @ BBBB', or 'unknown'."""
    return (
        when(matchup.contains(" vs. "), "home")
        .when(matchup.contains(" @ "), "away")
        .otherwise("unknown")
    )
