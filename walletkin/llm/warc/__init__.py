"""Read WARC (ISO 28500) records and extract metadata and plain text from responses."""
