"""Readers, writers and file decoders."""
