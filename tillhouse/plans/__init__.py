"""Load plans: jobs that load the feed into the warehouse and maintain its tables."""
