"""Data quality checks on the source feeds: completeness, validity and timeliness."""
