"""Schema contract of the loader input.

The loader needs 22 named columns.  Header names are matched after trimming,
in any case and any order; extra columns are allowed.  A missing column fails
the load with the full list of what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listory.schemas import LOAD_COLUMNS


class SchemaContractError(ValueError):
    pass


def header_map(columns: list[str], required: list[str] = LOAD_COLUMNS) -> dict[str, str]:
    """Map each required (logical) name to the actual column name."""
    lowered = {}
    for actual in columns:
        lowered.setdefault(actual.strip().lower(), actual)
    missing = [name for name in required if name not in lowered]
    if missing:
        raise SchemaContractError(f"input is missing required columns: {missing}")
    return {name: lowered[name] for name in required}


def apply_contract(df: DataFrame, required: list[str] = LOAD_COLUMNS) -> DataFrame:
    """Project the input onto the canonical names, in canonical order."""
    mapping = header_map(df.columns, required)
    return df.select([F.col(f"`{mapping[name]}`").alias(name) for name in required])
