"""Reports on customer profile files."""
