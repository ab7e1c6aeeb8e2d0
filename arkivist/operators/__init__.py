"""DataFrame-to-DataFrame steps of the migration."""
