WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, first, count(*) OVER (PARTITION BY doc_id, triple) AS times
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS first,
               unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS triple
        FROM split
    )
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, first + unnest([0, 1, 2]) AS place FROM windows WHERE times > 1)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND 100 * n_symbols <= 3 * length(body)
           AND 100 * len(regexp_extract_all(body, '\p{Lu}')) <= 40 * length(body)
           AND 100 * len(regexp_extract_all(body, '[^\pL\pM\x20\x09-\x0D]')) <= 40 * length(body)
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 2 * n_dup_lines <= len(lines)
           AND len(regexp_extract_all(body, '(?i)\b(asshole|bastard|bitch|clown|cretin|disgusting|'
               || 'dumbass|idiot|imbecile|jerk|loser|moron|pathetic|scum|scumbag|stupid|trash|'
               || 'worthless)\b')) <= greatest(1, length(body) / 2000) AS kept
FROM split LEFT JOIN repeats USING (doc_id)
