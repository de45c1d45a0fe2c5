"""Readers and writers: text files, CSV exports, line streams and result sinks."""
