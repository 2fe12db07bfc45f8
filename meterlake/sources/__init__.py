"""Readers and writers for the files, tables and stores that the jobs use."""
