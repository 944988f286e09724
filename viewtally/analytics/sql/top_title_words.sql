-- lower() here maps one character at a time, so the dotted I and the final sigma are spelled out.
WITH page_words AS (
    SELECT DISTINCT date, domain, page, views,
           lower(regexp_replace(
               replace(run, 'İ', 'i' || chr(775)),
               '([\p{Lu}\p{Ll}]\p{M}*)Σ(\p{M}*([^\p{Lu}\p{Ll}\p{M}]|$))', '\1ς\2', 'g')) AS word
    FROM (SELECT *, unnest(regexp_extract_all(page, '[\p{L}\p{M}\p{N}]+')) AS run FROM daily)
), words AS (
    SELECT date, domain, word, sum(views)::BIGINT AS views, count(*) AS pages
    FROM page_words
    GROUP BY ALL
)
SELECT date, domain,
       row_number() OVER (PARTITION BY date, domain ORDER BY views DESC, word)::INT AS rank,
       word, views, pages
FROM words
QUALIFY rank <= 25
