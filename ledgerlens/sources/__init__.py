"""Sources and sinks: the stored tables, CSV and Parquet layouts, workbook exports."""
