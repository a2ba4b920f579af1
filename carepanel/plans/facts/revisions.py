"""Upserts into a table of current facts, where revised values replace earlier versions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.sql import struct_of
from carepanel.operators.relational import aggregate_by, with_columns
from carepanel.sources.stored import StoredTable
from carepanel.sources.tables import PUBLICATION_ORDER, RawTables
from carepanel.workspace import new_scratch_folder

FACT_KEY = ("org_type", "org", "metric", "frequency", "year", "month", "quarter")
INITIAL_LOAD_CUTOFF = datetime(2021, 1, 1, tzinfo=UTC)

_VALUE_COLUMNS = (*PUBLICATION_ORDER, "org_name", "numerator", "denominator", "value")


def _latest_versions(facts: DataFrame) -> DataFrame:
    """Return the most recently published values and the sum of ``versions`` for each key."""
    latest = aggregate_by(
        facts,
        FACT_KEY,
        figures=f"max({struct_of(_VALUE_COLUMNS)})",
        versions="sum(versions)",
    )
    return latest.selectExpr(*FACT_KEY, "figures.*", "versions")


class CurrentFacts:
    """Maintains the latest version of every fact, even when batches are duplicated or arrive out of order.

    ``history`` stores each version once and is used to deduplicate redelivered facts.
    ``current`` applies any history writes it has not yet merged, so a failure between the two writes loses no data.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.history = StoredTable(spark, f"{location}/fact_history")
        self.current = StoredTable(spark, f"{location}/current_facts", key=FACT_KEY)

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch, inserting new keys and updating revised ones."""
        new_versions = batch.distinct()
        if self.history.exists():
            new_versions = new_versions.join(
                self.history.read().select("fact_id"), "fact_id", "left_anti"
            )
        self.history.append(new_versions)
        unmerged = with_columns(
            self.history.added_after(self.current.last_number()), versions="1L"
        )
        self.current.accumulate(
            _latest_versions(unmerged), _latest_versions, self.history.last_number()
        )

    def read(self) -> DataFrame:
        """Return one row per key, with its version count in ``versions``."""
        return self.current.read().drop("published_at")


def ratio_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Load the facts published before the cutoff, upsert the later ones and return the current facts."""
    facts = RawTables(spark, data_dir)["ratio_facts"]
    table = CurrentFacts(spark, out_dir or new_scratch_folder(spark, "facts"))
    is_before_cutoff = f"published_at < TIMESTAMP '{cutoff.isoformat()}'"
    table.merge(facts.filter(is_before_cutoff))
    table.merge(facts.filter(f"NOT {is_before_cutoff}"))
    return table.read()
