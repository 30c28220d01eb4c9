"""Champion/challenger promotion: promote a model only if it reduces error by a minimum margin."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from driftmill.functions.columns import first_matching_label
from driftmill.functions.payloads import merge_maps
from driftmill.operators.batching import high_water_mark
from driftmill.operators.cleaning import dedup_by_key
from driftmill.operators.ordering import RANGE_COLUMN, OrderedRanges
from driftmill.operators.runs import metric
from driftmill.operators.versions import (
    ARCHIVED,
    PRODUCTION,
    VERSION_ORDER,
    resolve_versions,
    get_latest_version_per_run,
)
from driftmill.session import materialize

MIN_IMPROVEMENT = 0.05

# Maximum number of candidates collected into a single row per promotion replay step.
_CHUNK_ROWS = 10_000


def challenge(
    candidates: DataFrame,
    runs: DataFrame,
    versions: DataFrame,
    error_metric: str = "rmse",
    min_improvement: float = MIN_IMPROVEMENT,
) -> DataFrame:
    """Decide whether to promote each model's candidate run over its highest production version.

    Expects one candidate per model. The result has ``run_id``, ``version``, ``version_id`` and
    ``error`` columns for both, prefixed with ``candidate_`` or ``champion_``.
    """
    errors = runs.select("run_id", metric(error_metric).alias("error"))

    def select_role_columns(df: DataFrame, role: str) -> DataFrame:
        return df.join(errors, "run_id", "left").selectExpr(
            "model_name",
            f"run_id AS {role}_run_id",
            f"model_version AS {role}_version",
            f"version_id AS {role}_version_id",
            f"error AS {role}_error",
        )

    registered = candidates.join(
        get_latest_version_per_run(versions), ["model_name", "run_id"], "left"
    )
    champions = resolve_versions(versions.drop("created_at"), [PRODUCTION])
    comparisons = select_role_columns(registered, "candidate").join(
        select_role_columns(champions, "champion"), "model_name", "left"
    )
    decision = first_matching_label(
        {
            "skipped_no_metric": isnull("candidate_error"),
            "skipped_no_version": isnull("candidate_version"),
            "promoted_first_model": isnull("champion_version"),
            "already_production": expr("champion_run_id = candidate_run_id"),
            "promoted_no_metric_in_prod": isnull("champion_error"),
            "promoted": _beats_champion(
                col("candidate_error"), col("champion_error"), min_improvement
            ),
        },
        "not_promoted",
    )
    production_version = expr(
        "if(decision LIKE 'promoted%', candidate_version, champion_version)"
    )
    return comparisons.withColumn("decision", decision).withColumn(
        "production_version", production_version
    )


def _beats_champion(
    candidate_error: Column, champion_error: Column, min_improvement: float
) -> Column:
    return candidate_error < champion_error * (1 - min_improvement)


def _build_stage_transitions(decisions: DataFrame) -> DataFrame:
    """Return the new stage, status and reason for both versions in each promotion or rejection."""

    def build_transition_expr(role: str, stage: str, status: str, reason: str) -> str:
        return (
            f"named_struct('version_id', {role}_version_id, 'run_id', {role}_run_id, "
            f"'new_stage', '{stage}', 'status', '{status}', 'reason', {reason})"
        )

    archive_reason = (
        "concat('replaced by version ', candidate_version, "
        "if(champion_error IS NULL, ', having no metric', ', whose error is lower'))"
    )
    rejection_reason = (
        "format_string('error %.4f is not clearly below the %.4f in production', "
        "candidate_error, champion_error)"
    )
    on_promotion = [
        build_transition_expr("candidate", PRODUCTION, "promoted", "''"),
        build_transition_expr("champion", ARCHIVED, "archived", archive_reason),
    ]
    on_rejection = [
        build_transition_expr("candidate", ARCHIVED, "rejected", rejection_reason),
        build_transition_expr("champion", PRODUCTION, "production", "''"),
    ]
    transitions_expr = f"if(decision = 'not_promoted', array({', '.join(on_rejection)}), array({', '.join(on_promotion)}))"
    decided = decisions.where("decision LIKE 'promoted%' OR decision = 'not_promoted'")
    return decided.selectExpr(f"inline({transitions_expr})").where(
        "version_id IS NOT NULL"
    )


def apply_stage_transitions(versions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Move promoted versions to production and archive replaced or rejected versions."""
    transitions = _build_stage_transitions(decisions).select("version_id", "new_stage")
    joined = versions.join(transitions, "version_id", "left")
    return joined.withColumn("stage", coalesce("new_stage", "stage")).drop("new_stage")


def tag_outcomes(runs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return both runs of each promotion or rejection, tagged with status and rejection reason."""
    outcomes = dedup_by_key(
        _build_stage_transitions(decisions), ["run_id"], ["version_id"], "last"
    )
    tags = outcomes.selectExpr(
        "run_id", "map('status', status, 'rejection_reason', reason) _tags"
    )
    tagged = runs.join(tags, "run_id")
    return tagged.withColumn("tags", merge_maps("tags", "_tags")).drop("_tags")


def replay_promotions(
    history: DataFrame, min_improvement: float = MIN_IMPROVEMENT
) -> DataFrame:
    """Apply the promotion rule to each model's versions in order, using the ``error`` column.

    Adds ``decision`` and the resulting ``champion_version`` and ``champion_error``. The rule is
    sequential, but only versions with a lower error than all earlier ones can be promoted, so
    these few are prefiltered in parallel. A negative error inverts the improvement margin, so
    those versions always pass the filter.
    """
    ranges = OrderedRanges(history, VERSION_ORDER, ["model_name"])
    candidates = ranges.running({"_lowest": ("min", "error")}, inclusive=False).where(
        "_lowest IS NULL OR error < _lowest OR error < 0"
    )
    promoted = _find_champions(candidates, min_improvement).withColumn(
        "_won", lit(True)
    )
    flagged = materialize(ranges.rows.join(promoted, "version_id", "left"))
    champion = when(col("_won"), struct(*VERSION_ORDER, "error"))
    replayed = ranges.running(
        {"_reign": ("max", champion), "_number": ("sum", lit(1))}, flagged
    )
    decisions = {"promoted_first_model": col("_number") == 1, "promoted": col("_won")}
    return replayed.select(
        *history.columns,
        first_matching_label(decisions, "not_promoted").alias("decision"),
        col("_reign.model_version").alias("champion_version"),
        col("_reign.error").alias("champion_error"),
    )


def _find_champions(candidates: DataFrame, min_improvement: float) -> DataFrame:
    """Return the ``version_id`` of each candidate that is promoted to champion.

    Candidates are grouped into chunks of bounded size. Step ``n`` aggregates the ``n``-th chunk of
    every model in parallel, starting from the previous step's champion.
    """
    range_window = Window.partitionBy(RANGE_COLUMN, "model_name").orderBy(
        *VERSION_ORDER
    )
    model_window = Window.partitionBy("model_name").orderBy(RANGE_COLUMN, "_chunk")
    chunks = materialize(
        candidates.withColumn(
            "_chunk", ceil(row_number().over(range_window) / _CHUNK_ROWS)
        )
        .groupBy(RANGE_COLUMN, "model_name", "_chunk")
        .agg(
            sort_array(collect_list(struct(*VERSION_ORDER, "error"))).alias(
                "contenders"
            )
        )
        .select(
            "model_name", "contenders", row_number().over(model_window).alias("step")
        )
    )

    def append_if_promoted(acc: Column, candidate: Column) -> Column:
        champion_error = coalesce(try_element_at(acc, lit(-1))["error"], "inherited")
        is_promoted = isnull(champion_error) | _beats_champion(
            candidate["error"], champion_error, min_improvement
        )
        return when(is_promoted, array_append(acc, candidate)).otherwise(acc)

    empty_array = array().cast(dict(chunks.dtypes)["contenders"])
    champion_errors = chunks.selectExpr(
        "model_name", "double(NULL) AS inherited"
    ).limit(0)
    promoted_dfs = []
    for step in range(1, high_water_mark(chunks, "step", default=1) + 1):
        aggregated = materialize(
            chunks.where(f"step = {step}")
            .join(champion_errors, "model_name", "left")
            .select(
                "model_name",
                "inherited",
                aggregate("contenders", empty_array, append_if_promoted).alias("line"),
            )
        )
        promoted_dfs.append(
            aggregated.selectExpr("explode(line.version_id) AS version_id")
        )
        champion_errors = aggregated.selectExpr(
            "model_name",
            "coalesce(try_element_at(line, -1).error, inherited) AS inherited",
        )
    return reduce(DataFrame.union, promoted_dfs)
