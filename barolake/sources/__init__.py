"""Sources and sinks: lake tables, watermarks, SQL databases, the warehouse and the weather API."""
