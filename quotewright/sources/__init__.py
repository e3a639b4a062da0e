"""Readers and writers for ERP tables, RFQ files, report formats and persisted state."""
