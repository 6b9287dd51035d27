"""DataFrame -> DataFrame operators of the hourly lane, daily lane, strategy and ledger."""
