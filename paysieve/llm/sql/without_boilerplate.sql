WITH lines AS (
    SELECT source, trim(unnest(string_split(text, chr(10))), ' ' || chr(9) || chr(13)) AS line
    FROM documents
),
boilerplate AS (
    SELECT coalesce(list(line), []) AS lines
    FROM (SELECT line FROM lines WHERE line <> '' GROUP BY line HAVING count(DISTINCT source) >= 8)
),
cleaned AS (
    SELECT
        documents.*,
        string_split(text, chr(10)) AS before,
        list_filter(
            string_split(text, chr(10)),
            lambda line: NOT list_contains(boilerplate.lines, trim(line, ' ' || chr(9) || chr(13)))
        ) AS after
    FROM documents, boilerplate
)
SELECT
    doc_id,
    array_to_string(after, chr(10)) AS text,
    lang,
    source,
    length(array_to_string(after, chr(10))) AS n_chars,
    coalesce(len(before), 0)::INTEGER AS n_lines,
    coalesce(len(before) - len(after), 0)::INTEGER AS n_removed
FROM cleaned
