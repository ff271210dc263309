"""Pre- and post-migration validation, and ledger reconciliation."""
