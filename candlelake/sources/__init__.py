"""External I/O: providers, readers, writers and catalog entries."""
