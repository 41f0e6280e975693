"""Ready-made jobs: each reads a data folder and returns (or writes) a table."""
