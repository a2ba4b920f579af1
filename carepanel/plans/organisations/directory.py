"""Parse each organisation's latest directory record into its role, postcode, successors and parents."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.documents import parse_json_elements, parse_json_strict
from carepanel.operators.relational import with_columns_evaluated_once, latest_per_key
from carepanel.sources.tables import RawTables

_TARGET_FIELD = "Target struct<OrgId struct<extension string>>"
RECORD_SCHEMA = """Organisation struct<
    GeoLoc struct<Location struct<PostCode string>>,
    Roles struct<Role array<string>>,
    Rels struct<Rel array<string>>,
    Succs struct<Succ array<string>>>"""


def _target_codes_expr(links_expr: str, field: str, value: str) -> str:
    parsed = parse_json_elements(links_expr, f"{field} string, {_TARGET_FIELD}")
    codes = f"filter({parsed}, link -> link.{field} = '{value}').Target.OrgId.extension"
    return f"coalesce(sort_array(array_distinct(array_compact({codes}))), array())"


def read_directory(records: DataFrame) -> DataFrame:
    """Return one row per organisation from its latest record, even if that record is malformed."""
    latest_records = latest_per_key(records, ["org_code"], ["fetched_at", "record_id"])
    roles = parse_json_elements("org.Roles.Role", "id string, primaryRole boolean")
    return with_columns_evaluated_once(
        latest_records, org=f"{parse_json_strict('body', RECORD_SCHEMA)}.Organisation"
    ).selectExpr(
        "org_code",
        "record_id",
        "org IS NOT NULL AS readable",
        f"get(filter({roles}, role -> role.primaryRole), 0).id AS primary_role",
        "org.GeoLoc.Location.PostCode AS postcode",
        _target_codes_expr("org.Succs.Succ", "Type", "Successor") + " AS successors",
        _target_codes_expr("org.Rels.Rel", "Status", "Active") + " AS active_parents",
    )


def succession_links(directory: DataFrame) -> DataFrame:
    """Return one edge from each organisation (``source``) to each of its successors (``target``)."""
    return directory.selectExpr("org_code AS source", "explode(successors) AS target")


def org_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary role, postcode, successors and active parents of every organisation."""
    return read_directory(RawTables(spark, data_dir)["org_records"])
