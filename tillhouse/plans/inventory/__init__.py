"""Order quantities, reorder signals, stock ledgers and product choice."""
