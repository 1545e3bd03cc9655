"""Readers and writers: landed trip tables, the file listing, panels and CSV exports."""
