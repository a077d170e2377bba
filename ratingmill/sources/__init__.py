"""Readers and writers: collections, JSON snapshots, published tables and scratch space."""
