"""Table-in, table-out operators: the ledger, point-in-time joins, rates, pricing, windows."""
