WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT row_no, array_to_string(words[start:start + 3], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 2, 2))) AS start
          FROM texts WHERE len(words) > 0)
), sizes AS (
    SELECT row_no, doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (row_no)
    GROUP BY ALL
), links AS (
    SELECT here, there
    FROM (SELECT a.row_no AS here, b.row_no AS there, count(*) AS shared
          FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL)
    JOIN sizes AS a ON a.row_no = here
    JOIN sizes AS b ON b.row_no = there
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reached(row_no, other_row, other_id) AS (
    SELECT row_no, row_no, doc_id FROM sizes
    UNION
    SELECT there, other_row, other_id FROM reached JOIN links ON here = row_no
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (row_no)
GROUP BY row_no, doc_id, n_shingles
