"""Reconciliation of tidied values against each workbook's total row, which the tidy jobs exclude.

A sum below the published total indicates dropped values, and a sum above it indicates double counting.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.measures import lenient_sum
from carepanel.operators.relational import (
    earliest,
    union_by_name,
    aggregate_by,
    with_columns,
)
from carepanel.operators.sheets import SHEET_KEYS, prefilter_by_position
from carepanel.plans.capacity import beds, covid, workforce
from carepanel.sources.tables import RawTables
from carepanel.workspace import run_concurrently, materialise

# Published totals are rounded to whole numbers.
TOLERANCE = 0.501

_FIGURE_KEYS = ["file_id", "item", "measure"]
_STATUS_EXPR = f"""CASE
    WHEN published IS NULL THEN 'no_total'
    WHEN abs(tidied - published) <= {TOLERANCE}D THEN 'agrees'
    WHEN tidied < published THEN 'under'
    ELSE 'over' END"""


def extract_published_totals(positions: DataFrame, cells: DataFrame) -> DataFrame:
    """Read the ``published`` total for each file, ``item`` and ``measure`` from the leftmost of its ``positions``."""
    positions = materialise(earliest(positions, _FIGURE_KEYS, ["col_no"]))
    numeric_cells = prefilter_by_position(
        cells.filter("num IS NOT NULL"), positions, "row_no"
    )
    return positions.join(numeric_cells, [*SHEET_KEYS, "row_no", "col_no"]).selectExpr(
        *_FIGURE_KEYS, "num AS published"
    )


def reconcile(
    facts: DataFrame, item_col: str, measures: Sequence[str], published: DataFrame
) -> DataFrame:
    """Compare sums with published totals per file, item and measure, counting rows (``facts``) and nulls (``missing``)."""
    measure_structs = ", ".join(
        f"struct('{measure}' AS measure, count(*) - count({measure}) AS missing, {lenient_sum(measure)} AS tidied)"
        for measure in measures
    )
    item_totals = aggregate_by(
        with_columns(facts, item=item_col),
        ["file_id", "item"],
        facts="count(*)",
        sums=f"array({measure_structs})",
    )
    joined = item_totals.selectExpr("* EXCEPT (sums)", "inline(sums)").join(
        published, _FIGURE_KEYS, "left"
    )
    return joined.selectExpr(
        *_FIGURE_KEYS,
        "published",
        "facts",
        "missing",
        "tidied",
        f"{_STATUS_EXPR} AS status",
    )


def _check_beds(files: DataFrame, cells: DataFrame) -> DataFrame:
    outline = beds.bed_outline(files, cells)
    published = extract_published_totals(
        beds.locate_total_cells(files, outline), cells.filter(beds.SHEET_RULE)
    )
    return reconcile(
        beds.tidy_beds(files, cells, outline),
        "metric",
        [*beds.ROLES.values()],
        published,
    )


def _check_covid_beds(files: DataFrame, cells: DataFrame) -> DataFrame:
    published = extract_published_totals(
        covid.total_places(cells), cells.filter(covid.SHEET_RULE)
    )
    return reconcile(
        covid.tidy_covid_beds(files, cells),
        "quarter_label",
        [*covid.MEASURES.values()],
        published,
    )


def _check_workforce(files: DataFrame, cells: DataFrame) -> DataFrame:
    tables = materialise(workforce.locate_tables(files, cells))
    published = extract_published_totals(
        workforce.total_places(tables, cells), cells.filter(workforce.SHEET_RULE)
    )
    return reconcile(
        workforce.tidy_workforce(tables, cells), "staff_group", ["fte"], published
    )


def published_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the tidied bed, covid and workforce values against each workbook's published totals."""
    raw = RawTables(spark, data_dir)
    checks = _check_beds, _check_covid_beds, _check_workforce
    return union_by_name(
        run_concurrently(
            spark,
            *(
                partial(check, raw["landed_files"], raw["sheet_cells"])
                for check in checks
            ),
        )
    )
