"""Purchase reports and daily shards built from a retail chain's users, orders and stores."""
