"""DataFrame -> DataFrame building blocks.  Every report is keyed by ``user_id``."""
