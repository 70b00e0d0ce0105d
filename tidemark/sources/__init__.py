"""Readers and writers: catalog tables, fixed-width text, CSV folders and workbooks."""
