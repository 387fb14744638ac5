"""Readers and writers. Every read declares its schema; every write is a DataFrameWriter."""
