"""DataFrame -> DataFrame operators: joins, marts, checks, history merges and analytics."""
