"""The tenant's daily user snapshot, restated as late events arrive.

The pipeline has three tables, each derived from the previous one: a log of the tenant's account changes, each
batch's corrections to the daily counts, and the snapshot. Only the people in a batch are reprocessed, and only
their hash buckets are read from the log; everyone else is already aggregated in the earlier corrections.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.incremental.loads import EventLog
from stampbook.models.tenant import (
    PERSON_KEY,
    build_account_intervals,
    account_state_conditions,
    filter_tenant_account_changes,
)
from stampbook.operators.daily import compute_daily_totals, sum_overlapping_intervals
from stampbook.operators.joins import lookup_join
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.layout import Layout
from stampbook.sinks.tables import Table
from stampbook.sinks.warehouse import Warehouse

_COUNT_COLUMNS = ["registered_users", "deregistered_users"]


def refresh_tenant_snapshot(
    warehouse: Warehouse,
    batch: DataFrame,
    batch_number: int,
    calendar: DataFrame,
    settings: Settings = DEFAULTS,
) -> Table:
    """Apply a batch of account events to ``incremental.tenant_user_snapshot`` and return that table.

    The snapshot runs through the later of ``settings.today`` and its previous end date. New days are inserted,
    restated rows updated and obsolete rows deleted; ``last_changed_batch`` records which batch last changed a row.
    """
    log = EventLog(
        warehouse.table("incremental", "tenant_account_log", Layout.by_key(PERSON_KEY)),
        ["event_id"],
    )
    corrections = warehouse.table("incremental", "tenant_count_corrections")
    snapshot = warehouse.table("incremental", "tenant_user_snapshot")
    changes = filter_tenant_account_changes(batch, settings.tenant_channel)
    incoming = changes.select(
        "event_id", "event_date_time", PERSON_KEY, "event_type", "brand"
    )
    entry = log.add(incoming)
    corrections.append(
        _compute_count_deltas(log, included=corrections.note("entry", 0)), entry=entry
    )

    end_date = max(
        settings.today,
        date.fromisoformat(snapshot.note("through", date.min.isoformat())),
    )
    counts = compute_daily_totals(
        corrections.read(),
        ["brand"],
        {name: F.col(name) for name in _COUNT_COLUMNS},
        calendar,
        end_date,
    )
    counts = counts.filter(F.greatest(*_COUNT_COLUMNS) > 0)
    if snapshot.exists():
        counts = lookup_join(counts, snapshot.read(), counts.columns).fillna(
            batch_number, "last_changed_batch"
        )
    else:
        counts = counts.withColumn("last_changed_batch", F.lit(batch_number))
    snapshot.replace(counts, through=end_date.isoformat())
    return snapshot


def _compute_count_deltas(log: EventLog, included: int) -> DataFrame:
    """Compute current minus previous counts per brand and date interval for people with entries after ``included``."""
    affected_people = log.after(included).select(PERSON_KEY).distinct()
    changes = lookup_join(
        log.table.read_near(affected_people), affected_people, PERSON_KEY, "semi"
    )
    current_intervals = build_account_intervals(changes).withColumn("sign", F.lit(1))
    previous_intervals = build_account_intervals(
        changes.filter(F.col("entry") <= included)
    ).withColumn("sign", F.lit(-1))
    signed_counts = {
        name: F.when(condition, F.col("sign"))
        for name, condition in account_state_conditions().items()
    }
    return sum_overlapping_intervals(
        current_intervals.unionByName(previous_intervals), ["brand"], signed_counts
    )
