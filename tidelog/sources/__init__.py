"""Readers and writers for input tables, the store, exports, dumps and intermediate tables."""
