"""Types of text columns, by the values that they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listory.functions.cleaning_rules import DECIMAL_LITERAL


def value_types(df: DataFrame) -> dict[str, str]:
    """The narrowest type that every value of a column fits: ``bigint``, ``double``, ``boolean`` or ``string``.

    NULLs fit every type; a column without values is text.  Columns that are
    not text keep their type.  One aggregate over all columns.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    checks = []
    for i, name in enumerate(texts):
        c = F.col(f"`{name}`")
        checks += [F.bool_and(F.when(c.isNotNull(), c.rlike(r"^[+-]?\d+$") & c.try_cast("long").isNotNull())).alias(f"bigint{i}"),
                   F.bool_and(c.rlike(DECIMAL_LITERAL)).alias(f"double{i}"),
                   F.bool_and(F.lower(c).isin("true", "false")).alias(f"boolean{i}")]
    held = df.agg(*checks).first() if checks else {}
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return types | {name: next((kind for kind in ("bigint", "double", "boolean") if held[f"{kind}{i}"]), "string")
                    for i, name in enumerate(texts)}
