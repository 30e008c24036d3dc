"""Spark jobs for a headline-feed analytics platform.

Ingest saved API pages and topic records, clean them into bronze, silver and
gold layers, score sentiment, build a star schema of marts, check data
quality, export to warehouses and answer dashboard questions, all as
DataFrame jobs that Catalyst plans and Spark distributes.
"""
