"""DataFrame operators: integrity, graph projection, quality, reconciliation, history and analytics."""
