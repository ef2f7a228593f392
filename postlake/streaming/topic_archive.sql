-- Raw topic archive: one row per topic position, payload as UTF-8 text.
SELECT DISTINCT ON ("topic", "partition", "offset") "topic", "partition", "offset", "timestamp", decode(value) AS value_text
FROM upload_messages
