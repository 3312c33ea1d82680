"""Helpers shared by the jobs: input fingerprints and job reports."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("linkrank")


def input_fingerprint(df: DataFrame, *params: object) -> str:
    """A short key for the rows of ``df``, in any order, and a parameter set.

    One aggregate over the data itself: a rerun on the same rows finds the checkpoints
    of an earlier, stopped run, and changed rows never do, even under the same file names.
    """
    hashed = F.xxhash64(*df.columns)
    again = F.xxhash64(F.lit(1), *df.columns)
    total = lambda h: F.sum(h.cast("decimal(20,0)")).cast("string")
    rows = df.agg(F.count(F.lit(1)), total(hashed), total(again)).first()
    return hashlib.sha1(repr((tuple(rows), params)).encode()).hexdigest()[:16]


def report(job: str, **figures: object) -> None:
    """Log a job's figures (counts, winners) for whoever runs it."""
    text = ", ".join(f"{k}={v}" for k, v in figures.items())
    log.info("%s: %s", job, text)
