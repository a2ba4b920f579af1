"""Compute the sources of the capacity panel concurrently.

Each source is aggregated to one row per area and quarter in its own Spark job, so only small
results are joined. Shared dependencies are computed once and reused.
"""

from collections.abc import Sequence
from concurrent.futures import Future
from functools import partial

from pyspark.sql import DataFrame

from carepanel.operators.relational import union_by_name
from carepanel.plans.capacity.absence import acute_absence_by_area, tidy_absence
from carepanel.plans.capacity.beds import (
    acute_beds,
    bed_outline,
    beds_by_area,
    unused_bed_files,
)
from carepanel.plans.capacity.covid import covid_beds_by_area, tidy_covid_beds
from carepanel.plans.capacity.patients import (
    SNAPSHOT_QUARTER,
    patients_by_area,
    tidy_patients,
)
from carepanel.plans.capacity.workforce import (
    locate_tables,
    pivot_staff_groups,
    staffing_by_area,
)
from carepanel.plans.organisations.bridge import materialise_bridge
from carepanel.plans.waits.pathways import (
    aggregate_completed_by_area,
    aggregate_completed_pathways,
)
from carepanel.plans.waits.referrals import (
    aggregate_referral_waits_by_area,
    tidy_referrals,
)
from carepanel.sources.tables import RawTables
from carepanel.workspace import run_concurrently, submit_in_background, materialise

BEDS = "bed_occupancy_quarterly"
ABSENCE = "sickness_absence_quarterly"
COVID = "covid_occupancy_quarterly"
REFERRALS = "referral_waits_quarterly"
WORKFORCE = "workforce_per_population"
PATHWAYS = "completed_pathways_vs_baseline"
ALL_SOURCES = (BEDS, ABSENCE, COVID, REFERRALS, WORKFORCE, PATHWAYS)


def load_bridge_async(
    raw: RawTables, bridge_dir: str | None = None
) -> Future[DataFrame]:
    """Compute or read the bridge table shared by all sources in the background."""
    return submit_in_background(raw.spark, lambda: materialise_bridge(raw, bridge_dir))


def set_aside(files: DataFrame, beds: DataFrame, workforce: DataFrame) -> DataFrame:
    """Return the workbooks that produce no facts, each with its quarantine ``reason``.

    ``beds`` is the output of ``bed_outline`` and ``workforce`` is the output of ``locate_tables``.
    """
    unreadable = workforce.filter("status != 'ok'").selectExpr(
        "file_id", "status AS reason"
    )
    quarantined = union_by_name([unused_bed_files(files, beds), unreadable])
    return files.select("file_id", "publisher", "folder", "file_name").join(
        quarantined, "file_id"
    )


class PanelInputs:
    """Builds the panel's sources from one set of raw tables and one bridge.

    Workbook validation starts on construction, while the bridge may still be loading.
    """

    def __init__(self, raw: RawTables, bridge: Future[DataFrame]) -> None:
        self.raw = raw
        self.files = raw["landed_files"]
        self.cells = raw["sheet_cells"]
        self.bridge = bridge
        self.bed_outline = submit_in_background(
            raw.spark, lambda: bed_outline(self.files, self.cells)
        )
        self.workforce_files = submit_in_background(
            raw.spark, lambda: materialise(locate_tables(self.files, self.cells))
        )

    def by_area(
        self, names: Sequence[str], snapshot_quarter: str = SNAPSHOT_QUARTER
    ) -> dict[str, DataFrame]:
        """Materialise the named sources concurrently, each with one row per area and quarter."""
        builders = {
            BEDS: self._beds,
            ABSENCE: self._absence,
            COVID: self._covid,
            REFERRALS: self._referrals,
            WORKFORCE: partial(self._workforce, snapshot_quarter),
            PATHWAYS: self._pathways,
        }

        def materialise_source(name: str) -> DataFrame:
            return materialise(builders[name]())

        return dict(
            zip(
                names,
                run_concurrently(
                    self.raw.spark,
                    *(partial(materialise_source, name) for name in names)
                ),
            )
        )

    def files_set_aside(self) -> DataFrame:
        """Return the quarantined bed and workforce workbooks, each with its ``reason``."""
        return set_aside(
            self.files, self.bed_outline.result(), self.workforce_files.result()
        )

    def _beds(self) -> DataFrame:
        return beds_by_area(
            acute_beds(self.files, self.cells, self.bed_outline.result()),
            self.bridge.result(),
        )

    def _absence(self) -> DataFrame:
        absence = tidy_absence(self.raw["absence_history"], self.raw["absence_monthly"])
        return acute_absence_by_area(absence, self.bridge.result())

    def _covid(self) -> DataFrame:
        return covid_beds_by_area(
            tidy_covid_beds(self.files, self.cells), self.bridge.result()
        )

    def _referrals(self) -> DataFrame:
        return aggregate_referral_waits_by_area(
            tidy_referrals(self.files, self.cells), self.bridge.result()
        )

    def _workforce(self, snapshot_quarter: str) -> DataFrame:
        patients = tidy_patients(self.files, self.raw["csv_lines"])
        staff = pivot_staff_groups(self.workforce_files.result(), self.cells)
        bridge = self.bridge.result()
        return staffing_by_area(
            staff, bridge, patients_by_area(patients, bridge, snapshot_quarter)
        )

    def _pathways(self) -> DataFrame:
        return aggregate_completed_by_area(
            aggregate_completed_pathways(self.raw["pathway_bands"]),
            self.bridge.result(),
        )
