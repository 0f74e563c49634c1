"""Sources and sinks: declared raw tables, batch loading and table writes."""

from martwright.sources.catalog import SOURCES, read_source, read_sources
from martwright.sources.batch import load_batch
from martwright.sources.tables import (
    VersionedTable, changed_since, incremental_upsert, materialize_table,
    stage_view, write_clustered,
)

__all__ = [
    "SOURCES", "read_source", "read_sources", "load_batch", "VersionedTable",
    "changed_since", "incremental_upsert", "materialize_table", "stage_view",
    "write_clustered",
]
