"""Readers and writers for typed tables, CSV files, raw text deliveries and temporary storage."""
