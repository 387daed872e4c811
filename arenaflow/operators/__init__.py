"""DataFrame operators: page routing, HTML extraction, merges, integrity checks and work lists."""
