"""Incremental loading: plan pending blocks and periods, and run the jobs that process them."""
