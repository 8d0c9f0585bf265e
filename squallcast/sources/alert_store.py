"""Durable alert outbox and the per-station state used to deduplicate alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallcast.functions.messages import message_columns
from squallcast.schema import STATION_COL
from squallcast.sources.ledger import BatchId, TableStore, TableSpec
from squallcast.sources.tables import empty_table

OUTBOX_SCHEMA = (
    "station_id bigint, situation_id bigint, observed_at timestamp_ntz, live_score int, "
    "previous_status string, subject string, body string"
)
_LAST_SEEN_TYPE = "struct<observed_at: timestamp_ntz, received_at: timestamp_ntz, situation_id: bigint>"


class AlertStore:
    """An outbox and a state table, committed atomically so that messages are never lost or duplicated.

    Each station's state is stored as a ``STATUS|time`` string. ``alert_states`` provides the initial state.
    ``extra_tables`` are included in the same commits.
    """

    def __init__(
        self, output_dir: str, alert_states: DataFrame, **extra_tables: TableSpec
    ):
        null_last_seen = F.lit(None).cast(_LAST_SEEN_TYPE).alias("last_seen")
        initial_state = alert_states.select(
            STATION_COL,
            "state_line",
            _stored_status().alias("first_status"),
            null_last_seen,
        )
        outbox_spec = TableSpec(empty_table(alert_states.sparkSession, OUTBOX_SCHEMA))
        self.ledger = TableStore(
            output_dir,
            outbox=outbox_spec,
            state=TableSpec(initial_state, [STATION_COL]),
            **extra_tables
        )

    def outbox(self) -> DataFrame:
        """Return all messages written to the outbox, for delivery by a mailer."""
        return self.ledger.read("outbox")

    def states(self) -> DataFrame:
        return self.ledger.read("state").select(STATION_COL, "state_line")

    def memory(self) -> DataFrame:
        """Return each station's state: ``previous_status`` (case and whitespace preserved), ``last_seen`` (the
        situation that set it) and ``first_status`` (the status before any situation was processed).
        """
        previous_status = _stored_status().alias("previous_status")
        return self.ledger.read("state").select(
            STATION_COL, previous_status, "first_status", "last_seen"
        )

    def send(
        self,
        alerts: DataFrame,
        remember: DataFrame | None = None,
        batch: BatchId | None = None,
        **extra_changes: DataFrame
    ) -> None:
        """Append an outbox message for each situation in ``alerts`` and upsert station state from ``remember``.

        ``remember`` holds one situation per station, with its ``status`` and ``first_status``. Defaults to ``alerts``.
        """
        state_updates = (alerts if remember is None else remember).select(
            STATION_COL,
            F.concat_ws("|", "status", F.col("observed_at").cast("string")).alias(
                "state_line"
            ),
            "first_status",
            F.struct("observed_at", "received_at", "situation_id").alias("last_seen"),
        )
        self.ledger.commit(
            {
                "outbox": alerts.withColumns(message_columns()),
                "state": state_updates,
                **extra_changes,
            },
            batch,
        )


def _stored_status() -> Column:
    return F.substring_index("state_line", "|", 1)
