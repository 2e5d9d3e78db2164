, terms AS (
    SELECT DISTINCT lower(v) AS term
    FROM (SELECT vocabulary AS v FROM term_variants
          UNION ALL
          SELECT variant_of FROM term_variants WHERE variant_of IS NOT NULL)
)
SELECT row_number() OVER (ORDER BY term COLLATE "C") AS pos, term FROM terms
