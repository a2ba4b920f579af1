"""Find missing or unreadable directory records that the bridge needs."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.operators.relational import union_by_name, aggregate_by
from carepanel.plans.organisations.directory import read_directory, succession_links
from carepanel.sources.tables import RawTables
from carepanel.workspace import materialise


def find_missing_records(reporting_orgs: DataFrame, directory: DataFrame) -> DataFrame:
    """Return reporting or successor codes with no readable record, with counts of affected rows and predecessors."""
    references = union_by_name(
        [
            reporting_orgs.selectExpr("org_code", "true AS reports"),
            succession_links(directory).selectExpr(
                "target AS org_code", "false AS reports"
            ),
        ]
    )
    reference_counts = aggregate_by(
        references.filter("org_code IS NOT NULL"),
        ["org_code"],
        reported_rows="count_if(reports)",
        predecessors="count_if(NOT reports)",
    )
    joined = reference_counts.join(
        directory.select("org_code", "readable"), "org_code", "left"
    )
    return joined.filter("readable IS NOT TRUE").selectExpr(
        "org_code",
        "if(readable IS NULL, 'no_record', 'unreadable') AS reason",
        "reported_rows",
        "predecessors",
    )


def pending_org_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the organisations to refetch. Without their records, data is mapped to a null area or dropped."""
    raw = RawTables(spark, data_dir)
    reporting_orgs = union_by_name(
        [
            raw["absence_history"].select("org_code"),
            raw["absence_monthly"].select("org_code"),
            raw["pathway_bands"].selectExpr("provider_org_code AS org_code"),
            raw["ratio_facts"]
            .filter("org_type = 'provider'")
            .selectExpr("org AS org_code"),
        ]
    )
    return find_missing_records(
        reporting_orgs, materialise(read_directory(raw["org_records"]))
    )
