"""Analyses beyond the monthly report: history, models, planning and catalog data quality."""
