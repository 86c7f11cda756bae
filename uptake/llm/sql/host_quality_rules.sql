-- Each document's measures and verdict, and its host's failure rate under a fitted beta prior.
WITH texts AS (
    SELECT doc_id,
           source AS host,
           coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word, 1) OVER reading || ' ' || lead(word, 2) OVER reading AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
        FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1)
    )
    GROUP BY doc_id
),
measures AS (
    SELECT doc_id, host,
           len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeated USING (doc_id)
),
judged AS (
    SELECT *,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR 4 * n_symbols > n_words OR 2 * n_dup_lines > n_lines
               OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words AS rule_failed
    FROM measures
),
hosts AS (
    SELECT *, (sum(failed) OVER () + 0.5) / (sum(size) OVER () + 1) AS mean
    FROM (SELECT host, count(*) AS size, count_if(rule_failed)::DOUBLE AS failed
          FROM judged WHERE host IS NOT NULL GROUP BY host)
),
prior AS (
    SELECT sum((failed - size * mean) ** 2 / size - mean * (1 - mean)) AS excess,
           sum((size - 1) * mean * (1 - mean)) AS possible,
           if(possible > 0 AND excess > 0,
              round(least(greatest(possible / excess - 1, 2), 10000), 4), 10000) AS strength
    FROM hosts
),
rates AS (
    SELECT host, (failed + strength * mean) / (size + strength) AS rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT rule_failed AND coalesce(rate <= 0.5, true) AS kept,
       host, n_lines, rule_failed,
       rate AS host_failure_rate,
       coalesce(rate > 0.5, false) AS host_blocked
FROM judged LEFT JOIN rates USING (host)
