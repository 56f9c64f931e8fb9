"""Batch jobs on the recrawl feed, which may contain late or duplicate records."""
