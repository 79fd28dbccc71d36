"""Replay each site's promotion decisions, validating every build against the last promoted one.

Each decision depends on the previous ones, but a site may have too many builds for a single task. Builds are
therefore split into small chunks that are replayed speculatively in parallel, each from an estimate of the current
build at its start. Chunks with an incorrect estimate are replayed until none remain. Two replays agree from the
first build that both promote, so corrections rarely propagate to the next chunk and a few iterations converge.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    inline,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from starledger.functions import is_true, let_binding
from starledger.operators.joins import skew_aware_join
from starledger.operators.ordering import (
    SLICE_OFFSET,
    SLICE_ID,
    sort_into_slices,
    with_last_non_null,
)
from starledger.publish import audit
from starledger.publish.manifests import (
    ENTRIES_TYPE,
    with_manifest_entries,
    with_build_record,
)
from starledger.sources.scratch import Workspace, checkpoint_df, set_aside

BUILDS_PER_CHUNK = 500

_CHUNK_KEY = ["output_root", SLICE_ID, SLICE_OFFSET]
_CURRENT_BUILD_TYPE = f"struct<build_no bigint, datasets {ENTRIES_TYPE}>"
_DECISIONS_TYPE = "array<struct<build_no bigint, decision string, current_build_no bigint, no_op boolean>>"


def replay_promotions(
    builds_df: DataFrame,
    caps: audit.VolumeLimits = audit.SITE_VOLUME_LIMITS,
    growth: audit.GrowthLimits = audit.SITE_GROWTH_LIMITS,
    stretch_length: int = BUILDS_PER_CHUNK,
) -> DataFrame:
    """Return each build's `decision`, the site's resulting `current_build_no`, and whether promotion was a `no_op`.

    The decision is 'invalid', 'volume' or 'growth' for the first audit that fails, and otherwise 'promoted'.
    `stretch_length` is the maximum number of builds per chunk.
    """
    chunks_df = checkpoint_df(_chunk_builds(builds_df, caps, stretch_length))
    replay_result = _replay_chunk(col("builds"), col("start"), growth)

    def compute_end_states(df: DataFrame) -> DataFrame:
        return df.select(*_CHUNK_KEY, "start", replay_result.current.alias("end"))

    with Workspace(builds_df.sparkSession) as workspace:
        boundaries_df = workspace.keep(
            compute_end_states(
                chunks_df.withColumn("start", lit(None).cast(_CURRENT_BUILD_TYPE))
            )
        )
        boundaries_df = workspace.supersede(
            boundaries_df, _with_better_start(boundaries_df)
        )
        while not (stale_df := boundaries_df.dropna(subset="better_start")).isEmpty():
            replayed_df = compute_end_states(
                chunks_df.join(
                    stale_df.select(*_CHUNK_KEY, col("better_start").alias("start")),
                    _CHUNK_KEY,
                )
            )
            unchanged_df = boundaries_df.filter(col("better_start").isNull()).drop(
                "better_start"
            )
            boundaries_df = workspace.supersede(
                boundaries_df, unchanged_df.unionByName(replayed_df)
            )
            boundaries_df = workspace.supersede(
                boundaries_df, _with_better_start(boundaries_df)
            )
        boundaries_df = set_aside(boundaries_df)
    decisions_df = chunks_df.join(boundaries_df, _CHUNK_KEY).select(
        "output_root", inline(replay_result.decisions)
    )
    return decisions_df.select(
        "build_no", "output_root", "decision", "current_build_no", "no_op"
    )


def _chunk_builds(
    builds_df: DataFrame, caps: audit.VolumeLimits, length: int
) -> DataFrame:
    """Run the stateless audits and group each site's consecutive builds into rows of at most `length` builds."""
    files = col("files")
    rejection_reason = when(
        audit.verdict(col("record"), files) != "ok", "invalid"
    ).when(
        size(audit.check_volume_limits(files, caps, fail_on_empty=True)) > 0, "volume"
    )
    audited_df = with_manifest_entries(with_build_record(builds_df)).select(
        "output_root",
        "build_no",
        rejection_reason.alias("objection"),
        audit.filter_dataset_entries(files).alias("datasets"),
    )
    return (
        sort_into_slices(audited_df, ["output_root", "build_no"])
        .groupBy("output_root", SLICE_ID, floor(col(SLICE_OFFSET) / length))
        .agg(
            F.min(SLICE_OFFSET).alias(SLICE_OFFSET),
            sort_array(collect_list(struct("build_no", "objection", "datasets"))).alias(
                "builds"
            ),
        )
        .select(*_CHUNK_KEY, "builds")
    )


def _replay_chunk(builds: Column, start: Column, growth: audit.GrowthLimits) -> Column:
    """Fold over one chunk's builds and return a struct of its `decisions` and the final `current` build."""

    def process_build(state: Column, build: Column) -> Column:
        current = state.current

        def apply_decision(decision: Column) -> Column:
            is_promoted = decision == "promoted"
            candidate = struct(
                build.build_no.alias("build_no"), build.datasets.alias("datasets")
            )
            new_current = when(is_promoted, candidate).otherwise(current)
            is_no_op = is_promoted & is_true(
                audit.count_changed_datasets(current.datasets, build.datasets) == 0
            )
            decision_entry = array(
                struct(build.build_no, decision, new_current.build_no, is_no_op)
            ).cast(_DECISIONS_TYPE)
            return struct(
                new_current.alias("current"),
                concat(state.decisions, decision_entry).alias("decisions"),
            )

        exceeds_growth_limits = (
            size(audit.check_growth_limits(current.datasets, build.datasets, growth))
            > 0
        )
        return let_binding(
            coalesce(
                build.objection, when(exceeds_growth_limits, "growth"), lit("promoted")
            ),
            apply_decision,
        )

    initial_state = struct(start, array()).cast(
        f"struct<current {_CURRENT_BUILD_TYPE}, decisions {_DECISIONS_TYPE}>"
    )
    return aggregate(builds, initial_state, process_build)


def _with_better_start(borders: DataFrame) -> DataFrame:
    """Add `better_start`, the corrected start build for each chunk that must be replayed, or null otherwise.

    A chunk should start from the last build promoted before it, and a site's first mismatched chunk is always
    assigned exactly that build. If the preceding chunk promoted nothing, a small current build is blocking the site's
    promotions. All later chunks are then replayed from that build at once, instead of one chunk per iteration.
    """

    def differs_from_start(build: Column) -> Column:
        return ~build.build_no.eqNullSafe(col("start.build_no"))

    promoted_build = when(differs_from_start(col("end")), col("end"))
    position = struct(SLICE_ID, SLICE_OFFSET)
    forward_filled_df = with_last_non_null(
        borders,
        ["output_root"],
        {"_build": promoted_build, "_has_moved": promoted_build.isNotNull()},
    )
    last_promoted = col("_build")
    first_mismatch = col("_first_wrong")
    mismatch = struct(
        position.alias("position"),
        last_promoted.alias("build"),
        (~is_true("_has_moved")).alias("is_stuck"),
    )
    first_mismatches_df = (
        forward_filled_df.filter(differs_from_start(last_promoted))
        .groupBy("output_root")
        .agg(min_by(mismatch, position).alias("_first_wrong"))
    )
    estimated_start = when(
        first_mismatch.is_stuck & (first_mismatch.position <= position),
        first_mismatch.build,
    ).otherwise(last_promoted)
    corrected_start = when(differs_from_start(estimated_start), estimated_start).alias(
        "better_start"
    )
    return skew_aware_join(
        forward_filled_df, first_mismatches_df, "output_root", "left"
    ).select(*borders.columns, corrected_start)
