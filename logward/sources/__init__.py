"""Readers and writers: declared schemas, hit tables, lookups and stores."""
