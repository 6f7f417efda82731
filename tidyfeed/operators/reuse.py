"""Intermediate results that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidyfeed.session import checkpoint_root


def computed_once(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it in the shared checkpoint folder.

    Later steps read the stored rows, so nothing is computed twice and a lost executor costs only
    its running tasks. Meant for narrow tables (ids, hashes, counts), not for texts. The stored rows
    outlive the job: Spark deletes them itself if ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is true, otherwise whoever keeps the checkpoint folder does.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
