"""Validate and apply proposal update requests, and parse their audit documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from tallyglass.functions.json_text import (
    array_length,
    is_json,
    mark_strings,
    extract_json_fields,
    decode_json_string,
)
from tallyglass.functions.numbers import null_to_zero, parse_money
from tallyglass.operators.joins import left_join_salting_nulls
from tallyglass.operators.transitions import get_applied_updates, replay_updates
from tallyglass.plans.requests import (
    REQUEST_ORDER,
    exists_at_request_time,
    ensure_creation_sequence,
)


def validate_updates(requests: DataFrame, proposals: DataFrame) -> DataFrame:
    """Each `proposal.update` request with the `stored_status`, and any `reason` to skip it."""
    stored_statuses = ensure_creation_sequence(proposals).select(
        "proposal_id", "created_in", col("status").alias("stored_status")
    )
    rejection_reason = (
        when(isnotnull("amount") & parse_money("amount").isNull(), "bad_amount")
        .when(isnull("new_status"), "no_new_status")
        .when(isnull("stored_status"), "unknown_proposal")
    )
    return (
        left_join_salting_nulls(
            requests, stored_statuses, ["proposal_id"], spread_by="request_id"
        )
        .withColumn(
            "stored_status", when(exists_at_request_time(), col("stored_status"))
        )
        .withColumn("reason", rejection_reason)
        .drop("created_in")
    )


def compute_net_changes(validated_requests: DataFrame) -> DataFrame:
    """Return each updated proposal's final values and the number of requests `applied`.

    Requests are deduplicated and applied in request order. A request with an expected status is
    applied only if the proposal has that status at that point.
    """
    return _to_changes(
        replay_updates(
            _to_transitions(validated_requests), "proposal_id", REQUEST_ORDER
        ),
        "applied",
    )


def get_applied_changes(validated_requests: DataFrame) -> DataFrame:
    """Return each request applied under the rules of `compute_net_changes`, with its new values."""
    applied_updates = get_applied_updates(
        _to_transitions(validated_requests), "proposal_id", REQUEST_ORDER
    )
    return _to_changes(applied_updates, *REQUEST_ORDER)


def get_replay_start_points(
    new_requests: DataFrame, stored_histories: DataFrame | None, *, resume: bool = True
) -> DataFrame:
    """Return the replay start point for each proposal affected by newly logged requests.

    A start point is the `first_run` to replay, the `opening_status` before that run, and the
    number of requests `applied_before` it. A stored history is resumed so that late-arriving
    requests are applied in order. If another service has since changed the status, or `resume` is
    false, a new history starts from the current status.
    """
    affected_proposals = (
        new_requests.filter(isnull("reason"))
        .select("proposal_id", "run", "stored_status")
        .distinct()
    )
    if stored_histories is None:
        new_histories = affected_proposals.withColumn(
            "applied_before", lit(0).cast("bigint")
        )
        return new_histories.toDF(
            "proposal_id", "first_run", "opening_status", "applied_before"
        )
    should_resume = (col("closing_status") == col("stored_status")) & lit(resume)
    reset_values = {
        "first_run": col("run"),
        "opening_status": col("stored_status"),
        "applied_before": null_to_zero("applied"),
    }
    return affected_proposals.join(stored_histories, "proposal_id", "left").select(
        "proposal_id",
        *(
            when(should_resume, col(name)).otherwise(value).alias(name)
            for name, value in reset_values.items()
        ),
    )


def select_requests_to_replay(
    logged_requests: DataFrame, histories: DataFrame
) -> DataFrame:
    """Select requests logged since each history's `first_run`, to replay from `opening_status`."""
    replay_df = logged_requests.join(histories, "proposal_id").filter(
        col("run") >= col("first_run")
    )
    return replay_df.withColumn("stored_status", col("opening_status"))


def finalize_histories(histories: DataFrame, net_changes: DataFrame) -> DataFrame:
    """Add the `closing_status` and the total number of requests `applied` to each history."""
    return histories.join(net_changes, "proposal_id", "left").select(
        *histories.columns,
        coalesce("status", "opening_status").alias("closing_status"),
        (col("applied_before") + null_to_zero("applied")).alias("applied"),
    )


def parse_change_documents(requests: DataFrame) -> DataFrame:
    """Check whether each request's audit document is valid JSON and extract its main fields.

    Fields that are missing or have the wrong JSON type are null. Documents are parsed before
    deduplication so that only the extracted fields are shuffled.
    """
    marked_json = when(col("is_valid"), mark_strings("changes"))
    document = col("document")
    return (
        requests.filter(isnotnull("changes"))
        .select("request_id", "changes", is_json("changes").alias("is_valid"))
        .withColumn("marked", marked_json)
        .withColumn(
            "document",
            extract_json_fields("marked", "reason", "before", "after", "fields"),
        )
        .withColumns(
            {
                field: extract_json_fields(document[field], "status")
                for field in ("before", "after")
            }
        )
        .select(
            "request_id",
            "is_valid",
            decode_json_string(document["reason"]).alias("reason"),
            decode_json_string(col("before.status")).alias("status_before"),
            decode_json_string(col("after.status")).alias("status_after"),
            array_length(document["fields"]).alias("field_count"),
        )
        .distinct()
    )


def _to_transitions(validated_requests: DataFrame) -> DataFrame:
    new_values = struct(
        parse_money("amount").alias("approved_amount"),
        col("requested_at").alias("updated_at"),
    )
    return validated_requests.filter(isnull("reason")).select(
        "proposal_id",
        *REQUEST_ORDER,
        col("stored_status").alias("start"),
        col("expected_status").alias("guard"),
        col("new_status").alias("state"),
        new_values.alias("payload"),
    )


def _to_changes(transitions: DataFrame, *extra_cols: str) -> DataFrame:
    status_cols = col("start").alias("stored_status"), col("state").alias("status")
    return transitions.select("proposal_id", *status_cols, "payload.*", *extra_cols)
