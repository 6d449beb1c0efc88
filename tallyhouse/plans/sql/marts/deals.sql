-- Each loaded opportunity once, with its gross and weighted value.
-- uses: loadable_opportunities
SELECT DISTINCT *, coalesce(pipeline_amount, 0) AS gross,
       coalesce(pipeline_amount::DECIMAL(30, 2) * probability, 0) AS weighted
FROM loadable_opportunities
