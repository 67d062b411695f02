"""DataFrame operators: record transforms, ordered scans, tables, suppression."""
