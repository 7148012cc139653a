-- The weekly rows of the default report window.
SELECT * FROM {{weekly_rows}}
WHERE collection_week BETWEEN DATE '2022-10-21' - 29 AND DATE '2022-10-21'
