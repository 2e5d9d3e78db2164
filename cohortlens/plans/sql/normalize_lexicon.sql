, terms AS (
    SELECT lower(regexp_replace(line, '^\s+|\s+$', '', 'g')) AS term FROM lexicon
)
SELECT row_number() OVER (ORDER BY term COLLATE "C") AS pos, term FROM terms
