"""Air-quality telemetry on Spark: ingestion, change data capture (CDC), medallion layers and fleet analytics."""
