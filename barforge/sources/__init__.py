"""Readers for landed and stored tables, and the sinks that write them back."""
