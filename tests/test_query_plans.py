"""Tests for the physical plan properties that let queries scale to large clusters and tolerate data skew."""

import re

import pytest
from pyspark.sql.functions import current_date

from starledger.defaults import AS_OF
from starledger.ingest import queries as ingest
from starledger.models import queries as models
from starledger.models.staging import MONTH_COLUMN
from starledger.plans.standard import STANDARD_RULES
from starledger.publish import queries as publish
from starledger.quality import queries as quality
from starledger.quality.rules import run_rules
from starledger.sources.inputs import read_input
from tests.support import capture_physical_plans, get_executed_plan


def test_snapshots_are_partially_deduplicated_before_shuffle(spark, small_dir):
    plan = get_executed_plan(models.current_state(spark, small_dir))
    assert re.search(
        r"Exchange hashpartitioning\(meta_full_name.*\n.*WindowGroupLimit .* Partial",
        plan,
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(publish.top_repos_by_stars(spark, small_dir))
    assert "EqualTo(meta_entity,repository)" in plan
    scanned_columns = set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    )
    assert scanned_columns == {
        "snapshot_id",
        "meta_fetched_at",
        "meta_entity",
        "meta_full_name",
        "stargazers_count",
    }


@pytest.mark.parametrize(
    "query",
    [
        models.popularity_ranking,
        models.repo_top,
        models.language_summary,
        models.topic_summary,
    ],
)
def test_ranks_and_medians_avoid_single_partition_shuffle(spark, small_dir, query):
    assert "SinglePartition" not in capture_physical_plans(query, spark, small_dir)


def test_captured_plans_include_stages_before_checkpoint(spark, small_dir):
    assert (
        capture_physical_plans(models.popularity_ranking, spark, small_dir).count(
            "Exchange rangepartitioning"
        )
        == 1
    )


def test_row_level_rules_are_counted_without_exploding_rows(spark, small_dir):
    model_dfs = {
        "current_state": read_input(spark, small_dir, "repo_snapshots").withColumn(
            MONTH_COLUMN, current_date()
        )
    }
    plan = get_executed_plan(
        run_rules(
            model_dfs,
            [rule for rule in STANDARD_RULES if rule.model in model_dfs],
            AS_OF,
        )
    )
    assert plan.count("Generate inline(arrays_zip") == 1 and not re.search(
        "explode|to_json|StructsToJson", plan
    )


def test_top_k_avoids_global_sort(spark, small_dir):
    plan = get_executed_plan(publish.top_repos_by_rank(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_each_json_document_is_parsed_once(spark, small_dir):
    plan = get_executed_plan(ingest.staged_files(spark, small_dir))
    assert plan.count("from_json(StructField(documents") == 1


@pytest.mark.parametrize(
    "query",
    [
        models.site_kpis,
        quality.check_not_null,
        quality.check_unique_keys,
        quality.summary_reconciliation,
        publish.export_format,
    ],
)
def test_query_scans_input_once(spark, small_dir, query):
    assert get_executed_plan(query(spark, small_dir)).count("FileScan") == 1
