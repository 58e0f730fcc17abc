"""Readers and writers: input tables, the partitioned store and generated quotes."""
