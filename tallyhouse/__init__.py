"""A procurement and supply-chain data warehouse on Apache Spark."""
