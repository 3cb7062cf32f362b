"""Schemas, readers and writers of the shop tables, and payment log parsing."""
