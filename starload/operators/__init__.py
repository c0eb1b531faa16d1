"""Generic DataFrame operators: dedup, keyed writes, lookups and audits."""
