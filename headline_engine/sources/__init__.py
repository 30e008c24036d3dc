"""Readers and writers: input tables, layers, topics, pages and warehouses."""
