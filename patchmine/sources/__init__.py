"""Readers and writers for input tables, record trees, HTTP responses, text files and the store."""
