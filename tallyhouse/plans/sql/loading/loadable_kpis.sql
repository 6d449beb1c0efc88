-- Repeats included.
-- uses: months
SELECT * FROM operational_kpis WHERE period IN (SELECT period FROM months)
