"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement lives in a ``.sql`` file beside the code it describes and reads
the tables as views named after them (``listing``, ``listing_feed``, ...).
The tests run each statement in DuckDB over the same Parquet tables and
compare the rows with the Spark job of the same name."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent

# job name -> SQL file, relative to the package
STATEMENTS: dict[str, str] = {
    "schema_contract": "sources/loader_columns.sql",
    "type_text_keys": "functions/loaded_text_keys.sql",
    "profile_city_zip_cardinality": "operators/zipcodes_per_city.sql",
    "current_snapshot": "operators/current_adverts.sql",
    "advert_with_type": "operators/adverts_with_type.sql",
    "cascade_delete": "operators/withdrawn_cascade.sql",
    "advert_detail": "operators/advert_by_external_id.sql",
    "dq_daily_metrics": "operators/daily_metrics.sql",
    "dq_zip_coverage": "operators/check_zip_coverage.sql",
    "dq_description_present": "operators/check_description_present.sql",
    "dq_volume_drift": "operators/volume_drift.sql",
    "dq_check_constraints": "operators/row_rule_violations.sql",
    "dq_foreign_keys": "operators/orphan_references.sql",
    "dq_single_current": "operators/multiple_open_versions.sql",
}

# Tables the statements read.
TABLES = ["listing_feed", "listing", "listing_version", "listing_description", "transaction_type",
          "item_type", "item_subtype", "city", "zipcode", "location", "dq_daily_metrics"]


def oracle_statements() -> dict[str, str]:
    return {name: (_HERE / rel).read_text() for name, rel in STATEMENTS.items()}
