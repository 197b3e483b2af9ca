"""Audit reports for the lake: load outcomes, data changes and coverage gaps."""
