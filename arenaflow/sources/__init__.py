"""Readers: captured pages, warehouse tables and run-state files."""
