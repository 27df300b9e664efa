"""Readers and writers for warehouse tables, object store files and saved models."""
