"""Ready-made jobs: each reads a folder of tables and answers one report."""
