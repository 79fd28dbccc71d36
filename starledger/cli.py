"""Run the monthly refresh, a single stage, a streaming job or a predefined query.

Each command prints one line of JSON and exits with code 1 if a data test or an audit fails.
"""

import argparse
import importlib
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from starledger.ingest.catalog import read_catalog_csv
from starledger.ingest.discovery import discover
from starledger.ingest.documents import read_snapshot_folder
from starledger.ingest.fetch import FetchRun, fetch
from starledger.plans.refresh import Inputs, Portfolio
from starledger.publish import audit
from starledger.publish.datasets import ExportError
from starledger.publish.queries import declared_datasets
from starledger.publish.site import Export, Limits
from starledger.quality.public_safety import count_forbidden_strings
from starledger.quality.queries import declared_rules
from starledger.quality.rules import failed_rules, run_rules
from starledger.session import build_session
from starledger.sources.inputs import SCHEMAS
from starledger.streaming import jobs
from starledger.streaming.sources import read_table_stream

Report = dict[str, Any]

# Streaming jobs that only require a root path, as job name -> (job class, input table).
_STREAM_JOBS = {
    "land-responses": (jobs.LandResponses, "fetch_responses"),
    "watch-fetches": (jobs.WatchFetches, "fetch_responses"),
    "load-history": (jobs.LoadHistory, "snapshot_files"),
    "current-state": (jobs.TrackCurrentState, "repo_snapshots"),
    "monthly-totals": (jobs.TrackMonthlyTotals, "repo_snapshots"),
    "language-summary": (jobs.TrackLanguageSummary, "repo_snapshots"),
}

_BOOLEAN_FLAG = {"action": "store_true"}
_OPTIONS = {
    "--root": {
        "required": True,
        "help": "folder that holds everything stored about the portfolio",
    },
    "--catalog": {
        "help": "hand-kept CSV file with a url header; its edits take effect in every run"
    },
    "--search-pages": {"help": "Parquet log of search result pages"},
    "--responses": {"required": True, "help": "Parquet log of the code host's answers"},
    "--snapshot-folder": {
        "help": "folder of extract_date=*/owner=*/repo=*/*.json files"
    },
    "--settings": {
        "help": "folder with dataset_columns and quality_rules tables, in place of the standard ones"
    },
    "--host": {"required": True, "help": "the code host that catalog URLs must name"},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "any day of the run's month (default: this month)",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day that ages are measured to (default: today)",
    },
    "--repo": {"help": "fetch only this OWNER/REPO"},
    "--force": _BOOLEAN_FLAG | {"help": "fetch again what has landed already"},
    "--rebuild": _BOOLEAN_FLAG
    | {"help": "derive the models from the whole history, not only from what is new"},
    "--skip-discovery": _BOOLEAN_FLAG | {"help": "leave the catalog as it is"},
    "--skip-export": _BOOLEAN_FLAG | {"help": "stop after the data tests"},
    "--fail-on-empty": _BOOLEAN_FLAG | {"help": "refuse a build with an empty dataset"},
    "--site-caps": _BOOLEAN_FLAG
    | {"help": "refuse a build beyond the row and size caps meant for a static site"},
    "--allow-growth": _BOOLEAN_FLAG
    | {"help": "accept datasets that more than doubled"},
    "--build-id": {"help": "name of the build folder (default: the current time)"},
    "--dry-run": _BOOLEAN_FLAG
    | {"help": "write and audit the build without making it current"},
    "--only": {"help": "the one dataset to export in a dry run"},
    "build": {"help": "the build's id"},
    "job": {"choices": _STREAM_JOBS},
    "--inbox": {"required": True, "help": "folder in which the job's input arrives"},
    "--every": {
        "help": "keep running with this interval, such as '5 minutes' (default: catch up and stop)"
    },
    "name": {"help": "package and query, such as models.language_summary"},
    "--data": {"required": True, "help": "folder of input tables"},
    "--output": {
        "help": "new folder for the whole result as Parquet (default: print its first rows)"
    },
}


class Commands:
    """CLI command handlers, with one method per subcommand."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        today = datetime.now(UTC).date()
        self.as_of = options.as_of or today
        self.run_date = options.run_date or today.replace(day=1)

    def refresh(self) -> Report:
        """Run all stages from discovery to publication."""
        inputs = Inputs(
            self._responses(),
            self._hand_kept(),
            self._search_pages(),
            self._snapshot_files(),
        )
        result = self._portfolio.refresh(
            inputs,
            host=self.options.host,
            run_date=self.run_date,
            as_of=self.as_of,
            skip_discovery=self.options.skip_discovery,
            skip_export=self.options.skip_export,
        )
        return {
            "discovery": result.discovery and result.discovery.counters,
            "fetch": _build_fetch_report(result.fetch),
            "failures": self._name_failures(result.release.failures),
            "export": result.release.export
            and _build_export_report(result.release.export),
        }

    def discover(self) -> Report:
        """Append new URLs from logged search pages to the catalog."""
        catalog = self._started_portfolio().catalog
        if (pages_df := self._search_pages()) is None:
            return {"lines": catalog.size()}
        run = discover(pages_df, catalog)
        return run.counters | {"lines": catalog.size()}

    def fetch(self) -> Report:
        """Write the run month's missing snapshots to the landing zone."""
        portfolio = self._started_portfolio()
        run = fetch(
            portfolio.catalog.lines(),
            self._responses(),
            portfolio.landing,
            landed_files=self._snapshot_files(),
            run_date=self.run_date,
            host=self.options.host,
            force=self.options.force,
            only=self.options.repo,
        )
        return _build_fetch_report(run)

    def build(self) -> Report:
        """Load new snapshots into the history and rebuild the models."""
        portfolio = self._portfolio
        portfolio.load(self._snapshot_files())
        return {
            "models": list(
                portfolio.warehouse.update(
                    portfolio.history, self.as_of, self.options.rebuild
                )
            )
        }

    def test(self) -> Report:
        """Run the data tests on the stored models."""
        portfolio = self._portfolio
        report = run_rules(portfolio.warehouse.tables(), portfolio.rules, self.as_of)
        return {"failures": self._name_failures(failed_rules(report))}

    def export(self) -> Report:
        """Run the data tests and publish the stored models if they pass."""
        if (test_report := self.test())["failures"]:
            return test_report
        portfolio = self._portfolio
        export_result = portfolio.site.export(
            portfolio.warehouse.tables(),
            run_date=self.run_date,
            tests_passed=True,
            build_id=self.options.build_id,
            dry_run=self.options.dry_run,
            only=self.options.only,
        )
        return _build_export_report(export_result)

    def scan(self) -> Report:
        """Scan a build for private field names and credential prefixes."""
        build = self._portfolio.site.build(self.options.build)
        if not build.folder.exists():
            raise FileNotFoundError(f"nothing is stored at {build.folder.path}")
        return {
            "failures": dict(
                count_forbidden_strings(build.files())
                .groupBy("pattern")
                .sum("hits")
                .collect()
            )
        }

    def promote(self) -> Report:
        """Promote a dry-run build or roll back to an earlier build."""
        return _build_export_report(self._portfolio.site.promote(self.options.build))

    def dashboard(self) -> Report:
        """Compute and store the dashboard panels from the current build."""
        portfolio = self._portfolio
        if (current := portfolio.site.current()) is None:
            raise ExportError("nothing is published yet")
        return {
            "panels": list(
                portfolio.dashboard.build(
                    current, portfolio.site.datasets, datetime.now(UTC)
                )
            )
        }

    def stream(self) -> Report:
        """Run a streaming job over the Parquet files that arrive in a folder."""
        job_class, table = _STREAM_JOBS[self.options.job]
        job = job_class(self.spark, f"{self.options.root}/streams/{self.options.job}")
        job.start(
            read_table_stream(self.spark, self.options.inbox, table), self.options.every
        ).awaitTermination()
        return {"folder": job.root}

    def query(self) -> Report:
        """Run a predefined query over a folder of input tables."""
        package, _, name = self.options.name.partition(".")
        result = getattr(
            importlib.import_module(f"starledger.{package}.queries"), name
        )(self.spark, self.options.data)
        if self.options.output:
            result.write.parquet(self.options.output)
            return {"output": self.options.output}
        return {"first_rows": [row.asDict() for row in result.take(20)]}

    @cached_property
    def _portfolio(self) -> Portfolio:
        options = self.options
        limits = Limits(
            caps=(
                audit.SITE_VOLUME_LIMITS
                if options.site_caps
                else audit.NO_VOLUME_LIMITS
            ),
            growth=None if options.allow_growth else audit.SITE_GROWTH_LIMITS,
            fail_on_empty=bool(options.fail_on_empty),
        )
        if not options.settings:
            return Portfolio(self.spark, options.root, limits=limits)
        datasets = declared_datasets(self.spark, options.settings)
        rules = declared_rules(self.spark, options.settings)
        return Portfolio(
            self.spark, options.root, datasets=datasets, rules=rules, limits=limits
        )

    def _started_portfolio(self) -> Portfolio:
        portfolio = self._portfolio
        if (manual_urls_df := self._hand_kept()) is not None:
            portfolio.catalog.follow(manual_urls_df)
        return portfolio

    def _hand_kept(self) -> DataFrame | None:
        return (
            read_catalog_csv(self.spark, self.options.catalog)
            if self.options.catalog
            else None
        )

    def _snapshot_files(self) -> DataFrame | None:
        folder = self.options.snapshot_folder
        return read_snapshot_folder(self.spark, folder) if folder else None

    def _search_pages(self) -> DataFrame | None:
        path = self.options.search_pages
        return (
            self.spark.read.schema(SCHEMAS["search_pages"]).parquet(path)
            if path
            else None
        )

    def _responses(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["fetch_responses"]).parquet(
            self.options.responses
        )

    def _name_failures(self, failures: dict[int, int]) -> dict[str, int]:
        return {
            str(rule): failures[rule.rule_id]
            for rule in self._portfolio.rules
            if rule.rule_id in failures
        }


_COMMANDS: dict[Callable[[Commands], Report], str] = {
    Commands.refresh: """--root --host --responses --catalog --search-pages --snapshot-folder --settings --run-date
        --as-of --skip-discovery --skip-export --fail-on-empty --site-caps --allow-growth""",
    Commands.discover: "--root --catalog --search-pages",
    Commands.fetch: "--root --host --responses --catalog --snapshot-folder --run-date --repo --force",
    Commands.build: "--root --snapshot-folder --as-of --rebuild",
    Commands.test: "--root --settings --as-of",
    Commands.export: """--root --settings --run-date --as-of --build-id --dry-run --only --fail-on-empty --site-caps
        --allow-growth""",
    Commands.scan: "build --root",
    Commands.promote: "build --root --settings --fail-on-empty --site-caps --allow-growth",
    Commands.dashboard: "--root --settings",
    Commands.stream: "job --root --inbox --every",
    Commands.query: "name --data --output",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(prog="starledger", description=__doc__)
    parser.set_defaults(
        **{option.lstrip("-").replace("-", "_"): None for option in _OPTIONS}
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in option_names.split():
            subparser.add_argument(option, **_OPTIONS[option])
    options = parser.parse_args(argv)

    logging.basicConfig()
    logging.getLogger("starledger").setLevel(logging.INFO)
    try:
        report = options.command(Commands(spark or build_session(), options))
    except (ExportError, FileNotFoundError) as error:
        report = {"error": str(error)}
    print(json.dumps(report, default=str))
    return 1 if report.get("error") or report.get("failures") else 0


def _build_fetch_report(run: FetchRun) -> Report:
    reason_counts_df = run.failures.groupBy(
        concat_ws(" ", "reason", "status_code")
    ).count()
    return run.counters | {"reasons": dict(sorted(reason_counts_df.collect()))}


def _build_export_report(export_result: Export) -> Report:
    build = export_result.build
    return {
        "folder": build.folder.path,
        "promoted": export_result.is_promoted,
        "no_op": export_result.no_op,
        "files": list(build.entries.values()),
    }
