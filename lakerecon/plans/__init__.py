"""Whole jobs: work lists, reconciliation reports, report runs, incremental rebuilds, bisection."""
