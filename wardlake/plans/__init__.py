"""Batch jobs that apply operators to their inputs, validate the results and commit them to the lake."""
