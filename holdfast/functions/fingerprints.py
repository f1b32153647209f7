"""Row hashes that are cheaper to shuffle than the wide rows they represent."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import xxhash64


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Hash `columns` into a deterministic `fingerprint` column.

    Accidental or crafted collisions are possible, so use it only to find candidates to compare.
    """
    return xxhash64(*columns).alias("fingerprint")
