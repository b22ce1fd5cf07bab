"""Sources and sinks: Parquet sheet tables, workbook files and JDBC databases."""
