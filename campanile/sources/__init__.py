"""Readers and writers: named tables, CSV, JSON lines, word vectors and pages."""
