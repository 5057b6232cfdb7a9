"""Sources and sinks: stored tables, CSV exports, cleaned CSV, catalog
tables and JDBC."""
