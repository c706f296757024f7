"""Models that are fitted on payment history, saved, and used to score new rows."""
