"""Incremental and streaming versions of the jobs, with progress kept on shared storage."""
