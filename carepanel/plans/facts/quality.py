"""Data quality checks and profiling for incoming ratio facts."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.operators.relational import aggregate_by, with_columns
from carepanel.sources.stored import StoredTable
from carepanel.sources.tables import RawTables
from carepanel.workspace import run_concurrently, new_scratch_folder

# Predicates matching invalid rows that would corrupt a roll-up, in the order failures are reported.
VALIDATION_RULES = {
    "no_org": "org IS NULL OR org = ''",
    "bad_year": "(year BETWEEN 1000 AND 9999) IS NOT TRUE",
    "bad_period": """(frequency = 'monthly' AND (month BETWEEN 1 AND 12) IS NOT TRUE)
        OR (frequency = 'quarterly' AND (quarter BETWEEN 1 AND 4) IS NOT TRUE)""",
    "missing_measure": "numerator IS NULL OR denominator IS NULL",
    "negative_measure": "numerator < 0 OR denominator < 0",
    "zero_denominator": "denominator = 0",
}

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def split_valid_invalid(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid facts, and the invalid facts with their ``reasons``. Each row is in exactly one output."""
    is_invalid = (
        "(" + " OR ".join(f"({rule})" for rule in VALIDATION_RULES.values()) + ")"
    )
    reason_exprs = ", ".join(
        f"if({rule}, '{name}', NULL)" for name, rule in VALIDATION_RULES.items()
    )
    invalid_facts = with_columns(
        facts.filter(is_invalid), reasons=f"array_compact(array({reason_exprs}))"
    )
    return facts.filter(f"{is_invalid} IS NOT TRUE"), invalid_facts


def metric_quantiles(facts: DataFrame) -> DataFrame:
    """Compute approximate quantiles of each indicator's ratios per year, using bounded-size sketches."""
    keys = ["org_type", "metric", "frequency", "year"]
    probabilities = ", ".join(map(str, QUANTILES.values()))
    metric_stats = aggregate_by(
        facts.filter("numerator IS NOT NULL AND denominator > 0"),
        keys,
        facts="count(*)",
        quantiles=f"percentile_approx(numerator / denominator, array({probabilities}), {_QUANTILE_ACCURACY})",
    )
    return metric_stats.selectExpr(
        *keys,
        "facts",
        *(f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
    )


def ratio_fact_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid facts to separate tables, and report each invalid fact with its failure reasons."""
    out_dir = out_dir or new_scratch_folder(spark, "validation")
    valid_facts, invalid_facts = split_valid_invalid(
        RawTables(spark, data_dir)["ratio_facts"]
    )
    _, quarantined = run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{out_dir}/accepted_facts").replace(valid_facts),
        lambda: StoredTable(spark, f"{out_dir}/quarantined_facts").replace(
            invalid_facts
        ),
    )
    return aggregate_by(quarantined, ["fact_id", "reasons"], copies="count(*)").select(
        "fact_id", "copies", "reasons"
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p10, median and p90 of each indicator across organisations, for benchmarking."""
    return metric_quantiles(RawTables(spark, data_dir)["ratio_facts"])
