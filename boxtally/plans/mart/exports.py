"""Validate and load worksheet exports: raw cell grids whose header row gives the column names."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    element_at,
    lit,
    size,
    transform,
    when,
)

from boxtally.functions.text import ascii_lower
from boxtally.plans.mart.sheets import WORKSHEETS
from boxtally.registry import job
from boxtally.session import run_concurrently
from boxtally.sources.parquet import save_table
from boxtally.sources.tables import read_table
from boxtally.workspace import materialize, resolve_output_folder

GRID_KEYS = ["export_id", "worksheet"]
HEADER_ROW = 1


def validate_grids(exports: DataFrame) -> DataFrame:
    """Return each grid's rejection `reason`, if any, and the `positions` of its required columns."""
    grid_summaries = exports.groupBy(*GRID_KEYS).agg(
        F.max(when(col("row_no") == HEADER_ROW, col("cells"))).alias("header"),
        (F.min(size("cells")) < F.max(size("cells"))).alias("is_ragged"),
    )
    with_names = grid_summaries.withColumn(
        "names", transform("header", lambda cell: ascii_lower(_null_to_empty(cell)))
    )
    with_positions = with_names.withColumn(
        "positions",
        transform(
            _required_headers(), lambda name: array_position("names", name).cast("int")
        ),
    )
    reason = (
        when(~col("worksheet").isin(list(WORKSHEETS)), "unknown_worksheet")
        .when(col("header").isNull(), "no_header")
        .when(array_contains("positions", 0), "missing_column")
        .when(size(array_distinct("names")) < size("names"), "repeated_column")
        .when(col("is_ragged"), "ragged_rows")
    )
    return with_positions.select(*GRID_KEYS, "positions", reason.alias("reason"))


def load_exports(exports: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Save one all-string table per worksheet, and the rows of rejected grids with their reason."""
    validated = exports.join(materialize(validate_grids(exports), "grids"), GRID_KEYS)
    valid_rows = validated.filter(
        col("reason").isNull() & (col("row_no") != HEADER_ROW)
    )
    tables = {
        sheet.table: valid_rows.filter(col("worksheet") == name).select(
            "export_id",
            "row_no",
            *(
                _null_to_empty(element_at("cells", col("positions")[index])).alias(
                    header
                )
                for index, header in enumerate(sheet.headers)
            ),
        )
        for name, sheet in WORKSHEETS.items()
    }
    tables["rejected_grids"] = validated.filter(col("reason").isNotNull()).drop(
        "positions"
    )
    *saved_tables, _ = run_concurrently(
        exports.sparkSession,
        (partial(save_table, df, out_dir, name) for name, df in tables.items()),
    )
    return dict(zip(WORKSHEETS, saved_tables, strict=True))


@job
def sheet_grid_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the exported grids by their headers, reject malformed ones and list the loaded cells.

    A grid with an unknown worksheet, an invalid header or inconsistent row lengths is rejected
    entirely, since its cells could be mapped to the wrong columns.
    """
    exports = read_table(spark, data_dir, "sheet_exports")
    tables = load_exports(exports, f"{resolve_output_folder(spark, out_dir)}/exports")
    cells = (
        df.unpivot(["export_id", "row_no"], None, "column_name", "cell").select(
            "export_id", "row_no", "column_name", lit(name).alias("worksheet"), "cell"
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, cells)


def _null_to_empty(cell: Column) -> Column:
    return coalesce(cell, lit(""))


def _required_headers() -> Column:
    return coalesce(
        *(
            when(col("worksheet") == name, lit(list(sheet.headers)))
            for name, sheet in WORKSHEETS.items()
        )
    )
