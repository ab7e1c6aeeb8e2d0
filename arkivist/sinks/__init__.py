"""Writers for tables, XML, logs and reports."""
