"""stayflow: Spark jobs for hotel-search event logs.

Batch analytics rank hotels and countries by popularity; ingestion jobs turn
delimited exports into typed tables and JSON messages, decode a message topic
back into rows, archive it as JSON (batch or checkpointed stream), index it as
documents, and convert folders of CSV files to Parquet.

Every job is a DataFrame plan: library code never creates a Spark session and
never brings table data to the Python driver.
"""

__all__ = ["schema"]
