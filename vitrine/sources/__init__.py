"""Table schemas, loading and validated ingest."""

from vitrine.sources.tables import SCHEMAS, check_schema, load_renamed, load_table, renamed_schema, storage_of, table_path

__all__ = ["SCHEMAS", "check_schema", "load_renamed", "load_table", "renamed_schema", "storage_of", "table_path"]
