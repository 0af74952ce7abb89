"""DuckDB SQL equivalents of the notebook mining queries."""

REPO_CATALOG_EXPORT_SQL = """
SELECT full_name, clone_url, nullif(description, '') AS description, created_at,
       rank() OVER (ORDER BY stars DESC) AS place
FROM repos WHERE main_language = 'Jupyter Notebook'
"""

REPO_FILE_MIRROR_SQL = """
SELECT file_path, parts[1] || '/' || parts[2] AS full_name, if(body IS NULL, 'failed', 'stored') AS status,
       strlen(body) AS n_bytes, fetch_error
FROM (SELECT *, string_split(file_path, '/') AS parts FROM repo_files)
WHERE parts[1] || '/' || parts[2] IN (SELECT full_name FROM repos WHERE main_language = 'Jupyter Notebook')
  AND NOT list_has_any(parts[3:-2], ['.ipynb_checkpoints', 'node_modules'])
  AND string_split(parts[-1], '.')[-1] IN ('md', 'ipynb', 'py', 'sh')
"""

_SOURCES = "SELECT *, split_part(file_path, '/', 1) AS username FROM repo_files WHERE NOT ends_with(file_path, '.csv')"
_CORPUS = (
    f"SELECT * FROM ({_SOURCES}) QUALIFY count(*) OVER (PARTITION BY username) < 100"
)

FILE_CATALOG_SQL = f"""
SELECT file_path, username, split_part(file_path, '/', 2) AS repo_name,
       array_to_string(string_split(file_path, '/')[3:], '/') AS file_name, strlen(body) AS n_bytes
FROM ({_SOURCES})
"""

OWNER_FILE_COUNTS_SQL = f"""
WITH owners AS (
    SELECT username, count(*) AS files, count(DISTINCT repo_name) AS repositories,
           count(*) FILTER (ends_with(file_path, 'ipynb')) AS notebooks,
           quantile_cont(count(*), 0.25) OVER () AS q1, quantile_cont(count(*), 0.75) OVER () AS q3
    FROM ({FILE_CATALOG_SQL}) GROUP BY username
)
SELECT * EXCLUDE (q1, q3), files < 100 AS under_100, files < 40 AS under_40,
       files > q3 + 1.5 * (q3 - q1) OR files < q1 - 1.5 * (q3 - q1) AS is_outlier
FROM owners
"""

NOTEBOOK_CELL_LINES_SQL = r"""
WITH notebooks AS (
    SELECT file_path, try_cast(body AS JSON) -> '$.cells[*]' AS cells
    FROM repo_files WHERE ends_with(file_path, 'ipynb')
),
cells AS (SELECT file_path, generate_subscripts(cells, 1) AS cell_no, unnest(cells) AS cell FROM notebooks),
sources AS (
    SELECT file_path, cell_no, cell ->> 'cell_type' AS cell_type,
           CASE json_type(cell, 'source')
               WHEN 'ARRAY' THEN [s ->> '$' FOR s IN json_extract(cell, '$.source[*]') IF json_type(s) = 'VARCHAR']
               WHEN 'VARCHAR' THEN regexp_extract_all(cell ->> 'source', '[^\n]*\n|[^\n]+')
           END AS lines
    FROM cells
)
SELECT file_path, cell_no::INT AS cell_no, generate_subscripts(lines, 1)::INT AS line_no, cell_type,
       unnest(lines) AS line
FROM sources WHERE cell_type IN ('code', 'markdown')
"""

_CORPUS_LINES = (
    f"SELECT * FROM ({NOTEBOOK_CELL_LINES_SQL}) SEMI JOIN ({_CORPUS}) USING (file_path)"
)

MARKDOWN_STATS_SQL = rf"""
WITH pieces AS (
    SELECT file_path, regexp_split_to_array(body, '\r\n|\r|\n') AS pieces
    FROM ({_CORPUS}) WHERE ends_with(file_path, 'md') AND body IS NOT NULL
),
found AS (SELECT *, [p FOR p IN pieces IF starts_with(p, '#')] AS headings FROM pieces)
SELECT file_path, len(pieces) - (pieces[-1] = '')::INT AS n_lines, len(headings) AS n_headings,
       coalesce(array_to_string(headings, chr(10)), '') AS headings
FROM found
"""

_NOTEBOOKS_PER_OWNER = f"SELECT count(*) AS size FROM ({_CORPUS}) WHERE ends_with(file_path, 'ipynb') GROUP BY username"

CORPUS_SIZE_HISTOGRAMS_SQL = f"""
WITH sizes AS (
    SELECT 'notebooks_per_owner' AS measure, size FROM ({_NOTEBOOKS_PER_OWNER})
    UNION ALL SELECT 'lines_per_markdown', n_lines FROM ({MARKDOWN_STATS_SQL})
),
bins AS (
    SELECT measure, unnest(edges[:-2]) AS low, unnest(edges[2:]) AS high, edges[-1] AS top
    FROM (VALUES ('notebooks_per_owner', [1, 6, 11, 21, 100]),
                 ('lines_per_markdown', [1, 21, 41, 81])) measures(measure, edges)
),
counted AS (
    SELECT bins.measure, low, high, count(size) AS n_values,
           nullif(sum(count(size)) OVER (PARTITION BY bins.measure), 0) AS total
    FROM bins LEFT JOIN sizes
      ON sizes.measure = bins.measure AND size >= low AND (size < high OR size = high AND high = top)
    GROUP BY bins.measure, low, high
)
SELECT * EXCLUDE (total), 100 * n_values / total AS percent,
       printf('%.1f%%', floor(1000 * n_values / total + 0.5) / 10) AS percent_label
FROM counted
"""

HEADING_TOP_WORDS_SQL = rf"""
WITH headings AS (
    SELECT 'markdown' AS origin, headings AS text FROM ({MARKDOWN_STATS_SQL})
    UNION ALL SELECT 'notebook', line FROM ({_CORPUS_LINES}) WHERE cell_type = 'markdown' AND starts_with(line, '#')
),
words AS (SELECT origin, unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{Nd}}_]+')) AS word FROM headings)
SELECT origin, word, count(*) AS occurrences,
       row_number() OVER (PARTITION BY origin ORDER BY count(*) DESC, word)::INT AS place
FROM words ANTI JOIN stop_words USING (word) WHERE length(word) > 1 GROUP BY origin, word QUALIFY place <= 20
"""

NOTEBOOK_IMPORTS_SQL = rf"""
WITH statements AS (
    SELECT file_path, line, strpos(line, 'import ') AS start FROM ({_CORPUS_LINES})
    WHERE cell_type = 'code' AND (start = 1 OR starts_with(line, 'from ') AND start > 0)
),
pieces AS (SELECT *, unnest(string_split(line[start + 7:], ',')) AS piece FROM statements),
names AS (
    SELECT file_path, regexp_replace(split_part(piece, ' as ', 1), '^[\s\v]+|[\s\v]+$', '', 'g') AS name,
           if(start = 1, '', regexp_replace(line[6:start - 1], '^[\s\v]+|[\s\v]+$', '', 'g') || '.') || name AS dotted,
           string_split(dotted, '.') AS parts
    FROM pieces
)
SELECT file_path, dotted AS import_name, parts[1] AS library, parts[2] AS module, parts[3] AS element
FROM names WHERE name <> ''
"""

IMPORT_DEPTH_COUNTS_SQL = f"""
SELECT (len(string_split(import_name, '.')) - 1)::INT AS dots, count(*) AS imports,
       count(DISTINCT file_path) AS notebooks
FROM ({NOTEBOOK_IMPORTS_SQL}) GROUP BY ALL
"""

_USAGE = f"""
imports AS MATERIALIZED ({NOTEBOOK_IMPORTS_SQL}),
used AS (
    SELECT file_path, unnest(['library', 'module', 'element']) AS level, unnest([library, module, element]) AS name
    FROM imports
),
reach AS (
    SELECT level, name, count(*) AS imports, count(DISTINCT file_path) AS notebooks,
           count(DISTINCT split_part(file_path, '/', 1)) AS owners
    FROM used WHERE name <> '' GROUP BY ALL
),
popular AS (
    SELECT level, name, notebooks, row_number() OVER (PARTITION BY level ORDER BY notebooks DESC, name)::INT AS place
    FROM reach QUALIFY place <= 20
),
matrix AS (
    SELECT level, file_path, name, place, coalesce(present, 0) AS present
    FROM (SELECT DISTINCT level, file_path FROM used) LEFT JOIN popular USING (level)
    LEFT JOIN (SELECT DISTINCT *, 1 AS present FROM used) USING (level, file_path, name)
)
"""

EXACT_IMPORT_REACH_SQL = f"WITH {_USAGE} SELECT * FROM reach"

IMPORT_POPULARITY_SQL = f"""
WITH {_USAGE}
SELECT level, name, notebooks,
       100 * notebooks / (SELECT nullif(count(*), 0) FROM ({_CORPUS}) WHERE ends_with(file_path, '.ipynb')) AS percent,
       place
FROM popular
"""

IMPORT_INCIDENCE_SQL = f"""
WITH {_USAGE}
SELECT *, row_number() OVER (PARTITION BY level ORDER BY flags DESC, file_path) AS row_no
FROM (
    SELECT level, file_path, coalesce(string_agg(present, '' ORDER BY place) FILTER (place > 0), '') AS flags
    FROM matrix GROUP BY ALL
)
"""

IMPORT_REPORT_SQL = f"""
WITH {_USAGE},
pairs AS (
    SELECT level, a.name AS name_a, b.name AS name_b, sum(a.present)::BIGINT AS files_a,
           sum(a.present * b.present)::BIGINT AS files_both, nullif(corr(a.present, b.present), 'nan') AS correlation
    FROM matrix a JOIN matrix b USING (level, file_path) WHERE a.place > 0 GROUP BY ALL
),
kept AS (
    SELECT level, name_a, coalesce(sum(abs(correlation)), 0) AS strength_a FROM pairs GROUP BY level, name_a
    QUALIFY row_number() OVER (PARTITION BY level ORDER BY round(strength_a, 9) DESC, name_a) <= 10
)
SELECT level, name_a, name_b, files_a, files_both, strength_a, correlation
FROM pairs JOIN kept USING (level, name_a) SEMI JOIN (SELECT level, name_a AS name_b FROM kept) USING (level, name_b)
"""

LIBRARY_GROUPS_SQL = f"""
WITH RECURSIVE used AS MATERIALIZED (SELECT DISTINCT file_path, library FROM ({NOTEBOOK_IMPORTS_SQL})),
libraries AS (
    SELECT library, count(*) AS n, (SELECT count(DISTINCT file_path) FROM used)::DOUBLE AS total
    FROM used WHERE library <> '' GROUP BY library HAVING n >= 5
),
members AS (SELECT * FROM used JOIN libraries USING (library)),
links AS MATERIALIZED (
    SELECT a.library AS here, b.library AS there FROM members a JOIN members b USING (file_path, total)
    GROUP BY a.library, b.library, a.n, b.n, total
    HAVING round((total * count(*) - a.n * b.n) / nullif(sqrt(a.n * (total - a.n) * b.n * (total - b.n)), 0), 9) >= 0.3
),
reached(library, member) AS (
    SELECT library, library FROM libraries UNION SELECT library, there FROM reached JOIN links ON member = here
)
SELECT library, n AS notebooks, min(member) AS group_name, count(*) AS group_size
FROM reached JOIN libraries USING (library) GROUP BY ALL
"""

FILE_REFERENCES_SQL = rf"""
SELECT *, regexp_replace(quoted, '["'']', '', 'g') AS file_name, split_part(file_name, '.', 2) AS extension,
       lower(split_part(file_name, '.', 1)) AS stem
FROM (
    SELECT DISTINCT file_path, regexp_extract(line, '["''|](\\?\w)*\.\w{{2,5}}["''|]') AS quoted
    FROM ({_CORPUS_LINES}) WHERE cell_type = 'code'
) WHERE quoted <> ''
"""

TOP_EXTENSIONS_SQL = f"""
SELECT extension, count(*) AS mentions, row_number() OVER (ORDER BY count(*) DESC, extension)::INT AS place
FROM ({FILE_REFERENCES_SQL}) GROUP BY extension QUALIFY place <= 10
"""

TOPIC_STEMS_SQL = f"""
SELECT stem, count(*) AS mentions, row_number() OVER (ORDER BY count(*) DESC, stem)::INT AS place
FROM ({FILE_REFERENCES_SQL})
WHERE length(stem) BETWEEN 4 AND 14 AND stem NOT IN ('train', 'test', 'submission', 'font', 'int')
GROUP BY stem QUALIFY place <= 20
"""

REPO_CORPUS_REPORT_SQL = f"""
SELECT * FROM (SELECT count(*) AS all_files, count(DISTINCT username) AS all_owners FROM ({_SOURCES}))
POSITIONAL JOIN (SELECT count(*) AS files, count(DISTINCT username) AS owners FROM ({_CORPUS}))
POSITIONAL JOIN (
    SELECT coalesce(sum(size), 0)::BIGINT AS notebooks, avg(size) AS notebooks_mean, median(size) AS notebooks_median
    FROM ({_NOTEBOOKS_PER_OWNER})
)
POSITIONAL JOIN (
    SELECT count(*) AS markdown_files, avg(n_lines) AS lines_mean, median(n_lines) AS lines_median
    FROM ({MARKDOWN_STATS_SQL})
)
"""
