"""Structured Streaming jobs over workbook exports."""
