"""DuckDB reference queries used to test the corpus jobs that can be expressed in SQL."""

LINE_DEDUP = """
WITH split AS (SELECT doc_id, text, string_split(text, chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS number FROM split),
trimmed AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS line
    FROM lines
),
windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER onward AS last_line,
           [line, lead(line) OVER onward, lead(line, 2) OVER onward] AS passage
    FROM trimmed WHERE line <> '' WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
),
later AS (
    FROM windows WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, first_line) > 1
),
cut AS (SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number FROM later),
cuts AS (SELECT doc_id, list(number) AS numbers FROM cut GROUP BY doc_id)
SELECT doc_id,
       if(numbers IS NULL, text, coalesce(array_to_string(
           list_filter(lines, lambda line, n: NOT list_contains(numbers, n - 1)), chr(10)
       ), '')) AS text,
       coalesce(len(numbers), 0)::INT AS n_removed_lines
FROM split LEFT JOIN cuts USING (doc_id)
"""
