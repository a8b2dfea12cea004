"""Batch jobs that modify a store. Each ends in a single commit, so an interrupted job changes nothing."""
