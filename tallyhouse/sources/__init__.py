"""Table sources and versioned table storage."""

from tallyhouse.sources.store import Draft, Store, open_store
from tallyhouse.sources.tables import Source, Tables, open_tables

__all__ = ["Draft", "Source", "Store", "Tables", "open_store", "open_tables"]
