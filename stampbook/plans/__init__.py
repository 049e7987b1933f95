"""The model dependency graph and the jobs that build the warehouse."""
