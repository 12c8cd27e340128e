"""Sources and sinks: declared schemas, table reads and extract writes."""

from tallyspark.sources.schemas import SCHEMAS
from tallyspark.sources.tables import Tables, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "read_table", "table_path"]
