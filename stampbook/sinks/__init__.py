"""Output sinks: working directories, tables with atomic commits, and the warehouse."""
