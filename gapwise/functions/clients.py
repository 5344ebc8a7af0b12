"""Column expressions for identifying clients."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def is_pc(client_type_col: str = "system_type") -> Column:
    """Return whether the client type is ``PC`` (case-insensitive, untrimmed); never null."""
    return coalesce(col(client_type_col).isin("PC", "Pc", "pC", "pc"), lit(False))


def device_identity(client_type_col: str = "system_type") -> Column:
    """Identify an anonymous client by IP address for PCs and by device id otherwise."""
    return when(is_pc(client_type_col), col("ip")).otherwise(col("uuid"))


def null_if_placeholder(id_col: str) -> Column:
    """Replace placeholder identifiers (an empty string or ``"null"``) with null."""
    return when(~col(id_col).isin("", "null"), col(id_col))
