"""Readers and decoders of landed tables and payloads."""
