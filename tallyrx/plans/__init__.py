"""Report plans: invoices, reconciliations, payouts, checks and staging jobs."""
