"""Intermediate results behind the reports, one per pipeline step.

Use these to trace the lineage of a reported figure: which jobs passed a filter, which release
priced a line, or what a cost was before averaging. Each function runs one analysis step on a whole
data directory with the default rules and adds no logic of its own.
"""
