"""shelfwise: supply-chain analytics on Spark."""
