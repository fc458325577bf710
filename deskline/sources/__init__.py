"""Readers and writers of landed tables, workbooks, documents and vector tables."""
