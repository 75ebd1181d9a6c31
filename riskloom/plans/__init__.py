"""Batch jobs that read their inputs and write tables to an output directory."""
