"""Transaction sources: CSV files, catalog tables, connectors, raw export lines and bucket listings."""
