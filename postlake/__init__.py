"""postlake: ingestion and cleaning of user-post records on Apache Spark.

A *post* is a user's image or video upload with eleven fields.  Posts are
sampled from a relational source table, validated against the post contract,
published to a topic as JSON, landed by key into a landing zone, cleaned in
batch into a keyed table (upsert by ``unique_id``) and appended by a stream
into a time-stamped relational table.  Reporting queries run over the topic,
the landing zone and both sinks.

Everything is expressed with DataFrames, built-in Spark SQL functions and
Structured Streaming; only single summary rows pass through the Spark driver.
"""

__version__ = "0.1.0"
