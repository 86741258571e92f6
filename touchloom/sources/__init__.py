"""Data sources and sinks: CRM exports, tables, event streams and SQL databases."""
