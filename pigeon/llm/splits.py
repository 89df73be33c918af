"""Split of labelled documents into a learning and a held-out part."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(id_col: str) -> Column:
    """Every fourth document, by checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))
