"""Tracking and redaction of a target's erased accounts, so later loads cannot restore them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from coursemart.sources.database import Database
from coursemart.sources.store import Store

_ERASED_ACCOUNTS = "erased_accounts"


def record_erased(store: Store, accounts: DataFrame) -> DataFrame:
    """Add accounts (`id`) to the target's erased accounts table and return the full table."""
    table = store.table(_ERASED_ACCOUNTS)
    ids = accounts.select("id")
    table.replace(ids.union(table.read()).distinct() if table.exists() else ids)
    return table.read()


def with_erasure_flag(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add an `_erase` flag that is true for the given accounts' events and null otherwise."""
    user_id = col("id").cast(events.schema["user_id"].dataType).alias("user_id")
    return events.join(
        accounts.select(user_id, lit(True).alias("_erase")), "user_id", "left"
    )


def redact_accounts(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Null out `user_id` and `ip_address` for the given accounts, and set `erased` if present."""
    is_retained = col("_erase").isNull()
    updates = {name: when(is_retained, col(name)) for name in ("user_id", "ip_address")}
    if "erased" in events.columns:
        updates["erased"] = col("erased") | ~is_retained
    return (
        with_erasure_flag(events, accounts).withColumns(updates).select(events.columns)
    )


def apply_erasures(store: Store, events: DataFrame) -> DataFrame:
    """Redact the events of accounts erased from the target. No-op for database targets."""
    if isinstance(store.target, Database) or not store.table(_ERASED_ACCOUNTS).exists():
        return events
    return redact_accounts(events, store.table(_ERASED_ACCOUNTS).read())
