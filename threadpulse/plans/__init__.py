"""Batch jobs that chain operators and publish the results partitioned by run date."""
