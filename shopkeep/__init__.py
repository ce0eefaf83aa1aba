"""shopkeep: analytics and data-integrity jobs for an online shop, on Apache Spark."""
