"""DataFrame -> DataFrame operators: cleaning, sales, customers, dashboard
reads, statistics and models."""
