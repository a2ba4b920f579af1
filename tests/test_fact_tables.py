import math
import random
from collections import defaultdict

from carepanel.plans.facts.quality import approx_metric_quantiles, ratio_fact_validation
from carepanel.plans.facts.revisions import CurrentFacts
from carepanel.plans.facts.store import COLUMNS
from carepanel.plans.waits.pathways import (
    approx_reporting_counts,
    compute_reporting_counts,
)
from carepanel.sources.stored import StoredTable
from carepanel.sources.tables import RawTables
from carepanel.statements import render_statement
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect,
    read_rows,
    stopped_at,
    write_tables,
)


def test_fact_upsert_is_idempotent_across_partial_replayed_and_failed_batches(
    spark, small_dir, tmp_path
):
    facts_df = RawTables(spark, small_dir)["ratio_facts"]
    CurrentFacts(spark, str(tmp_path)).merge(facts_df.filter("hash(fact_id) > 0"))
    with stopped_at(StoredTable, "merge"):
        CurrentFacts(spark, str(tmp_path)).merge(
            facts_df.filter("hash(fact_id, 1) > 0")
        )
    table = CurrentFacts(spark, str(tmp_path))
    table.merge(facts_df)
    table.merge(facts_df)
    assert_matches_sql(
        table.read(), render_statement("ratio_fact_upsert"), connect(small_dir)
    )


def test_every_fact_is_either_accepted_or_quarantined(spark, tiny_dir, tmp_path):
    ratio_fact_validation(spark, tiny_dir, str(tmp_path))
    accepted_df = StoredTable(spark, f"{tmp_path}/accepted_facts").read()
    quarantined_df = (
        StoredTable(spark, f"{tmp_path}/quarantined_facts").read().drop("reasons")
    )
    assert_rows_equal(
        accepted_df.union(quarantined_df),
        RawTables(spark, tiny_dir)["ratio_facts"].collect(),
    )


def test_approx_quantiles_are_within_one_percent_rank_error(spark, small_dir, tmp_path):
    rng = random.Random(6)
    large_group = [
        {"numerator": rng.lognormvariate(0, 2), "denominator": 1.0}
        for _ in range(60_000)
    ]
    facts = read_rows(small_dir, "ratio_facts") + large_group
    ratios_by_key = defaultdict(list)
    for fact in facts:
        if fact["numerator"] is not None and (fact["denominator"] or 0) > 0:
            key = tuple(map(fact.get, ("org_type", "metric", "frequency", "year")))
            ratios_by_key[key].append(fact["numerator"] / fact["denominator"])
    rows = approx_metric_quantiles(
        spark, write_tables(tmp_path, ratio_facts=facts)
    ).collect()
    assert {row[:4]: row.facts for row in rows} == {
        key: len(values) for key, values in ratios_by_key.items()
    }
    for row in rows:
        sorted_ratios = sorted(ratios_by_key[row[:4]])
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[5:]):
            min_rank = max(math.floor((quantile - 0.01) * row.facts), 1)
            max_rank = math.ceil((quantile + 0.01) * row.facts)
            assert (
                sorted_ratios[min_rank - 1] <= estimate <= sorted_ratios[max_rank - 1]
            )


def test_approx_reporting_counts_are_within_five_percent_of_exact_counts(
    spark, small_dir
):
    exact_counts = connect(small_dir).sql("""
        SELECT monthyr, count(*), count(DISTINCT provider_org_code),
               count(DISTINCT provider_org_code || '|' || commissioner_org_code)
        FROM pathway_bands GROUP BY monthyr""")
    expected = {row[0]: row[1:] for row in exact_counts.fetchall()} | {
        "many": (300_000, 3000, 300_000),
        "none": (1, 0, 0),
    }
    edge_cases_df = spark.range(300_001).selectExpr(
        "if(id = 0, 'none', 'many') AS monthyr",
        "if(id = 0, NULL, string((id - 1) div 100)) AS provider_org_code",
        "string(id % 100) AS commissioner_org_code",
    )
    rows = (
        approx_reporting_counts(spark, small_dir)
        .union(compute_reporting_counts(edge_cases_df))
        .collect()
    )
    assert {row.monthyr: row.records for row in rows} == {
        month: counts[0] for month, counts in expected.items()
    }
    for row in rows:
        for estimate, exact_count in zip(row[2:], expected[row.monthyr][1:]):
            assert abs(estimate - exact_count) <= 0.05 * exact_count
