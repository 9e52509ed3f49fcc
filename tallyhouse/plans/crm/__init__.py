"""CRM jobs that rebuild the customer database from its change log and join it with usage data."""
