"""DuckDB reference queries that the tests use to verify the text jobs."""

WORD_COUNTS = """
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '[a-zA-Z'']+')) AS word FROM documents) GROUP BY ALL
"""
