"""Vendor file ingestion: headers, mapping specs, upload validation and standard columns."""
