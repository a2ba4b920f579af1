-- The twelve months with their names and financial quarters.
SELECT month::INT AS month,
       strftime(make_date(2000, month, 1), '%B') AS name,
       strftime(make_date(2000, month, 1), '%b') AS abbreviation,
       [4, 4, 4, 1, 1, 1, 2, 2, 2, 3, 3, 3][month] AS quarter
FROM range(1, 13) AS months (month)
