"""Whole jobs: the batch report and ready-to-run jobs over a folder of tables."""
