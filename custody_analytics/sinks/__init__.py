"""Writers. Every writer is idempotent: rerunning a job after a failure yields the same stored data."""

from custody_analytics.sinks.writers import (
    append_new,
    export_csv,
    publish_documents,
    write_new_version,
    write_snapshots,
)

__all__ = ["append_new", "export_csv", "publish_documents", "write_new_version", "write_snapshots"]
