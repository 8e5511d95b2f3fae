"""DataFrame-to-DataFrame operators: cleaners, joins, promotion and ledger logic."""
