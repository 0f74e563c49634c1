"""The onboarding mart kept current from the change log read as a file stream.

Each micro-batch is stored in the change history (idempotently, by batch id) and merged into
stored summaries of the applications it touches, so a batch costs what its own rows and
applications cost, however long the history is. Late changes are applied like any other, since
a summary does not depend on the order in which changes arrive. The history serves rebuilds, and
rules under which the second change of any status counts as the review: that can't be merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import onboarding as ob
from martwright.plans.incremental import merge_changes, update_mart
from martwright.sources.catalog import source_schema
from martwright.sources.tables import TableSet
from martwright.streaming.common import append_history, read_history, run_file_stream


def stream_onboarding_mart(spark: SparkSession, source_dir: str, dims: dict[str, DataFrame], state_dir: str,
                           rules: ob.OnboardingRules = ob.DEFAULT_RULES,
                           max_files_per_trigger: int | None = None) -> TableSet:
    """Run the stream until the files present are processed; return the set that holds ``onboarding_mart``."""
    tables = TableSet(spark, f"{state_dir}/tables")
    history_path = f"{state_dir}/change_history"

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_history(batch, batch_id, history_path)
        tables.discard()  # what a failed batch wrote is not published
        if rules.review == "second_event":
            history = read_history(spark, history_path, source_schema("onboarding_applications"))
            update_mart(tables, history, batch.select("application_id").distinct(), dims, rules)
        else:
            merge_changes(tables, batch, dims, rules)
        tables.publish()

    run_file_stream(spark, source_dir, source_schema("onboarding_applications"), f"{state_dir}/checkpoint",
                    handle, max_files_per_trigger)
    return tables
