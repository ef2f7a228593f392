"""Sources: Parquet tables, the topic (Kafka or files with Kafka's columns), JDBC and JSON."""
