"""Typed reads of event tables and event files, and result sinks."""
