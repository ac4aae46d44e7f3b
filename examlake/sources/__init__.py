"""Readers and writers for source files, archives, lake zones, exports and the warehouse."""
