"""Batch jobs that modify stores: publishing, loading, recovery, repair and erasure."""
