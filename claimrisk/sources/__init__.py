"""Table sources and sinks: declared schemas, checked reads, idempotent writes."""

from claimrisk.sources.schemas import (
    CLAIM_SCORES_SCHEMA,
    CLAIM_UPDATES_SCHEMA,
    CLAIMS_SCHEMA,
    MODEL_RUNS_SCHEMA,
    MODEL_VERSIONS_SCHEMA,
    SCHEMAS,
)
from claimrisk.sources.tables import (
    distinct_by_key,
    distinct_claims,
    read_table,
    table_path,
    write_table,
)

__all__ = [
    "CLAIMS_SCHEMA",
    "CLAIM_SCORES_SCHEMA",
    "CLAIM_UPDATES_SCHEMA",
    "MODEL_RUNS_SCHEMA",
    "MODEL_VERSIONS_SCHEMA",
    "SCHEMAS",
    "distinct_by_key",
    "distinct_claims",
    "read_table",
    "table_path",
    "write_table",
]
