"""A single fact table that holds the tidy facts from all publications in a common schema."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.measures import lenient_sum
from carepanel.functions.sql import literal
from carepanel.operators.relational import aggregate_by
from carepanel.plans.capacity.absence import absence_monthly_tidy
from carepanel.plans.capacity.beds import bed_availability_tidy
from carepanel.plans.capacity.social_care import social_care_spend_annual
from carepanel.plans.geography.populations import age_band_shares
from carepanel.plans.waits.cancer import cancer_waits_monthly
from carepanel.plans.waits.discharge import discharge_delay_monthly
from carepanel.plans.waits.emergency import emergency_waits_monthly
from carepanel.plans.waits.referrals import referral_waits_tidy
from carepanel.sources.stored import StoredTable
from carepanel.workspace import run_concurrently, new_scratch_folder

COLUMNS = {
    "source": "string",
    "year": "int",
    "month": "int",
    "quarter": "int",
    "org": "string",
    "org_name": "string",
    "metric": "string",
    "numerator": "double",
    "denominator": "double",
    "value": "double",
    "frequency": "string",
}
SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS.items())

# Maps each source to the job that produces it and the frequency of its facts.
SOURCES = {
    "bed_availability_tidy": (bed_availability_tidy, "quarterly"),
    "absence_monthly_tidy": (absence_monthly_tidy, "monthly"),
    "referral_waits_tidy": (referral_waits_tidy, "monthly"),
    "discharge_delay_monthly": (discharge_delay_monthly, "monthly"),
    "cancer_waits_monthly": (cancer_waits_monthly, "monthly"),
    "emergency_waits_monthly": (emergency_waits_monthly, "monthly"),
    "social_care_spend_annual": (social_care_spend_annual, "annual financial"),
    "age_band_shares": (age_band_shares, "annual calendar"),
}


class FactStore:
    """Fact table partitioned into one folder per source, so each source can be overwritten independently."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location

    def _part(self, source: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.location}/{source}", schema=SCHEMA)

    def rewrite(self, source: str, facts: DataFrame, frequency: str) -> None:
        """Overwrite one source's partition with ``facts``, filling missing columns with null."""
        column_exprs = {name: name for name in facts.columns} | {
            "source": literal(source),
            "frequency": literal(frequency),
        }
        cast_exprs = (
            f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in COLUMNS.items()
        )
        self._part(source).replace(facts.selectExpr(*cast_exprs))

    def read(self) -> DataFrame:
        """Read the facts from every source that has been written."""
        paths = [
            version.folder
            for source in SOURCES
            for version in self._part(source).versions()
        ]
        return self.spark.read.schema(SCHEMA).parquet(*paths)


def summarise_facts(facts: DataFrame) -> DataFrame:
    """Count facts, organisations and metrics per source and year, and sum the numerators and denominators."""
    keys = ["source", "frequency", "year"]
    sum_exprs = {name: lenient_sum(name) for name in ("numerator", "denominator")}
    series_totals = aggregate_by(
        facts, [*keys, "org", "metric"], facts="count(*)", **sum_exprs
    )
    return aggregate_by(
        series_totals,
        keys,
        facts="sum(facts)",
        orgs="count(DISTINCT org)",
        metrics="count(DISTINCT metric)",
        **sum_exprs,
    )


def ratio_fact_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sources: Iterable[str] = tuple(SOURCES),
) -> DataFrame:
    """Write the tidy facts from ``sources`` (all by default) to the fact table, and return a summary of that table."""
    store = FactStore(spark, f"{out_dir or new_scratch_folder(spark, 'store')}/facts")

    def refresh_source(source: str) -> None:
        job, frequency = SOURCES[source]
        store.rewrite(source, job(spark, data_dir), frequency)

    run_concurrently(spark, *(partial(refresh_source, source) for source in sources))
    return summarise_facts(store.read())
