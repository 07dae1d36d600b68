"""Readers and writers: tables, files, catalogs and topic logs."""
