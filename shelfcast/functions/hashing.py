"""Deterministic hash buckets for sampling and experiment arms. Uses MD5 so other tools can reproduce them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.keys import all_not_null


def hash_bucket(keys: Sequence[str], n_buckets: int) -> Column:
    """Return the first 32 bits of the MD5 of the '|'-joined keys, modulo `n_buckets`, or null if any key is null."""
    leading_bits = F.conv(
        F.substring(F.md5(F.concat_ws("|", *keys)), 1, 8), 16, 10
    ).cast("long")
    return F.when(all_not_null(*keys), (leading_bits % n_buckets).cast("int"))


def hash_label(keys: Sequence[str], labels: Sequence[str]) -> Column:
    """Assign one of `labels` uniformly and deterministically, based only on the keys."""
    return F.get(F.lit(list(labels)), hash_bucket(keys, len(labels)))
