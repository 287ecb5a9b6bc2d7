"""Batch jobs. Each reads its input, applies operators, and writes files or commits to a store."""
