"""Readers and writers: layer tables, captured feed pages, landing envelopes, the live feed."""
