-- uses: registered_population_by_area
WITH population_snapshots AS (SELECT * FROM registered_population_by_area)
SELECT * FROM ({{staffing_measures}})
