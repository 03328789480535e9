"""Readers and writers: raw exports, stored tables and the relational database."""
