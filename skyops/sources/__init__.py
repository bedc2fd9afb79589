"""Sources and sinks: declared schemas, snapshot folders and the request feed."""

from skyops.sources.snapshot import (
    Snapshot,
    SchemaMismatch,
    load_snapshot,
    read_requests,
    read_result_rows,
    save_snapshot,
    table_counts,
    write_changes,
)
