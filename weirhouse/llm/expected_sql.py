"""DuckDB SQL that defines the expected results of the corpus queries that can be expressed in SQL."""

TEXTS_WITHOUT_BOILERPLATE = """
WITH pages AS (
    SELECT source, text, count(*) OVER (PARTITION BY source) AS site_pages, row_number() OVER () AS page
    FROM (SELECT DISTINCT source, text FROM documents WHERE text IS NOT NULL)
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
    FROM pages, unnest(string_split(text, chr(10))) WITH ORDINALITY AS listed(line, place)
), judged AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, trimmed) AS holders,
        trimmed <> '' AND holders >= 5 AND holders / site_pages > 0.01 AS is_boilerplate
    FROM lines
), cleaned AS (
    SELECT source, text, count(*) FILTER (is_boilerplate) AS dropped,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '') AS kept
    FROM judged GROUP BY source, text
)
SELECT doc_id, d.source, kept AS text, coalesce(dropped, 0) AS n_lines_dropped
FROM documents d LEFT JOIN cleaned c ON d.source IS NOT DISTINCT FROM c.source AND d.text = c.text
"""
