"""Generic DataFrame operators: de-duplication, upserts, surrogate keys, checks."""

from daybook.operators.dedup import earliest_extracted, keep_first, latest_version, null_safe_anti_join
from daybook.operators.upsert import insert_skip_conflicts, upsert_by_key
from daybook.operators.surrogate import assign_surrogate_keys
from daybook.operators.checks import (
    column_rule_violations,
    foreign_key_violations,
    primary_key_violations,
)

__all__ = [
    "earliest_extracted", "keep_first", "latest_version", "null_safe_anti_join", "insert_skip_conflicts",
    "upsert_by_key", "assign_surrogate_keys", "column_rule_violations",
    "foreign_key_violations", "primary_key_violations",
]
