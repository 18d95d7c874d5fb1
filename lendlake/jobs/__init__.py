"""Batch jobs that write to warehouse tables. Each is idempotent and safe to restart."""
