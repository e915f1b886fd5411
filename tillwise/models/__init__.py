"""Models that are fitted to the transaction history."""
