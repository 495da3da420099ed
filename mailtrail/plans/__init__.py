"""Whole jobs and one entry per report; each report reads the input tables from a folder."""
