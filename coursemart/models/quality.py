"""Helpers for evaluating models on held-out data."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from coursemart.sources.store import Store

logger = logging.getLogger(__name__)


def is_held_out(key: str) -> Column:
    """Flag every fifth id as test data. These rows are scored but excluded from training."""
    return col(key) % 5 == 0


def report_quality(store: Store, job_name: str, metrics: DataFrame) -> None:
    """Publish a job's single row of evaluation metrics as `<job_name>_quality` and log it."""
    published = store.publish(f"{job_name}_quality", metrics)
    logger.info("%s: %s", job_name, published.first().asDict())
