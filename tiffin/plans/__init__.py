"""Multi-step plans: checked publishing, full rebuilds, merges and SQL answering."""
