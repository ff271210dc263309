"""Daily history tables: nightly rollup, backfill and restatement for late-arriving orders."""
