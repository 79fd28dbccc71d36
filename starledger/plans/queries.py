"""Query entry points that run the multi-stage pipelines on a directory of input tables.

Results are written to `target`, or to a scratch directory if no target is given.
"""

from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starledger.defaults import AS_OF, HOST, RUN_DATE
from starledger.ingest.queries import staged_files
from starledger.models.history import SnapshotHistory
from starledger.models.queries import staged_rows
from starledger.models.warehouse import Warehouse, describe
from starledger.plans.refresh import Inputs, Portfolio
from starledger.plans.release import release
from starledger.publish.queries import declared_datasets
from starledger.publish.site import GROWTH_LIMITS_ONLY, NO_LIMITS, Site
from starledger.quality.queries import declared_rules
from starledger.session import run_concurrently
from starledger.sources.inputs import create_literal_df, read_input
from starledger.sources.scratch import new_scratch_path

_ATTEMPT_SCHEMA = """
    attempt int, failed_rules bigint, published boolean,
    current_attempt int, current_repo_count bigint, current_total_stars bigint"""


def monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    as_of: date = AS_OF,
    skip_discovery: bool = False,
    skip_export: bool = False,
    fail_on_empty: bool = False,
    host: str = HOST,
    target: str | None = None,
) -> DataFrame:
    """Run the monthly refresh and summarize each dataset from its published files, or its model if unpublished."""
    datasets = declared_datasets(spark, data_dir)
    portfolio = Portfolio(
        spark,
        target or new_scratch_path(spark, "portfolio"),
        datasets=datasets,
        rules=declared_rules(spark, data_dir),
        limits=replace(GROWTH_LIMITS_ONLY, fail_on_empty=fail_on_empty),
    )
    inputs = Inputs(
        **{
            table.name: read_input(spark, data_dir, table.name)
            for table in fields(Inputs)
        }
    )
    result = portfolio.refresh(
        inputs,
        host=host,
        run_date=run_date,
        as_of=as_of,
        skip_discovery=skip_discovery,
        skip_export=skip_export,
    ).release
    if result.export:
        dataset_dfs = run_concurrently(
            spark, result.export.build.read, datasets.values()
        )
    else:
        dataset_dfs = [result.models[dataset.model] for dataset in datasets.values()]
    return describe(dict(zip(datasets, dataset_dfs)), "dataset").withColumns(
        {
            "snapshot_date": lit(result.models["site_kpis"].first().snapshot_date).cast(
                "date"
            ),
            "failed_rules": lit(len(result.failures)).cast("bigint"),
            "published": lit(result.export is not None),
        }
    )


def gated_publish(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Try to publish the landed files, then the flat snapshots, and report the current build after each attempt."""
    root = target or new_scratch_path(spark, "gate")
    site = Site(spark, f"{root}/site", declared_datasets(spark, data_dir), NO_LIMITS)
    warehouse = Warehouse(spark, f"{root}/warehouse")
    rules = declared_rules(spark, data_dir)
    history = SnapshotHistory(spark, f"{root}/history")
    history.load(staged_files(spark, data_dir))

    attempts, attempt_by_build_id = [], {}
    sources = [
        (warehouse.update, history),
        (warehouse.build, staged_rows(spark, data_dir)),
    ]
    for attempt_no, (build_models, source) in enumerate(sources, start=1):
        result = release(
            build_models(source, as_of), site, rules, run_date=run_date, as_of=as_of
        )
        attempt = {
            "attempt": attempt_no,
            "failed_rules": len(result.failures),
            "published": result.export is not None,
        }
        if result.export:
            attempt_by_build_id[result.export.build.record["build_id"]] = attempt_no
        if current_build := site.current():
            kpis = current_build.read(site.datasets["site_kpis"]).first()
            attempt |= {
                "current_attempt": attempt_by_build_id.get(
                    current_build.record["build_id"]
                ),
                "current_repo_count": kpis.repo_count,
                "current_total_stars": kpis.total_stars,
            }
        attempts.append(attempt)
    return create_literal_df(spark, attempts, _ATTEMPT_SCHEMA)
