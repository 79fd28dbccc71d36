"""Data quality gate: models are published only if every rule passes."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from starledger.models.lineup import Models
from starledger.publish.site import Export, Site
from starledger.quality.rules import Rule, failed_rules, run_rules

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReleaseResult:
    """The materialized models, failure counts by rule ID, and the export result, if any."""

    models: Models
    failures: dict[int, int]
    export: Export | None


def release(
    models: Models,
    site: Site | None,
    rules: Sequence[Rule],
    *,
    run_date: date,
    as_of: date
) -> ReleaseResult:
    """Run data quality rules on the materialized models and, if all pass and `site` is given, publish to it."""
    failures = failed_rules(run_rules(models, rules, as_of))
    tests_passed = not failures
    if not tests_passed:
        log.warning(
            "%d of %d rules fail, so nothing is published: %s",
            len(failures),
            len(rules),
            failures,
        )
    export = (
        site.export(models, run_date=run_date, tests_passed=tests_passed)
        if site and tests_passed
        else None
    )
    return ReleaseResult(models, failures, export)
