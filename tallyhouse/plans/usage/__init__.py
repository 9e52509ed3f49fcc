"""A mobile network's data and call records: volumes, costs, sessions and insights."""
