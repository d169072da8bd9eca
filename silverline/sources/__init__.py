"""Readers and writers: files and tables, SQL databases, REST APIs and message logs."""
