"""DataFrame -> DataFrame steps. Every per-symbol step partitions by ``code``."""
