"""Point-in-time equity analytics on Spark: feeds, bitemporal vaults, adjusted prices, facts,
marts, research queries, data quality and streaming ingestion."""
