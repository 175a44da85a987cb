"""Sources and sinks: tables, topic records, change feeds, text lines, catalogs, JDBC."""
