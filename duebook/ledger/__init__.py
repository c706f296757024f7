"""Reports and controls on the invoice ledger."""
