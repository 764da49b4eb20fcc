"""Output sinks: Parquet tables with idempotent writes, and the blocklist stores."""
