"""Batch jobs that write data: loads, repairs, refreshes and exports. All are safe to rerun."""
