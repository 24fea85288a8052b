"""Fixed-size hashes for deduplicating wide rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(*column_names: str) -> Column:
    """Hash the given columns with SHA-256 so that deduplication shuffles 32 bytes instead of full headers.

    Values are length-prefixed before hashing, which distinguishes null from ``''`` and keeps column
    boundaries unambiguous.
    """
    values = [F.col(name).cast("string") for name in column_names]
    length_prefixed = [
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in values
    ]
    return F.unhex(F.sha2(F.concat(*length_prefixed), 256))
