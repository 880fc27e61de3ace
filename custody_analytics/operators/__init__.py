"""DataFrame-to-DataFrame building blocks; none reads files, the clock or collects rows."""
