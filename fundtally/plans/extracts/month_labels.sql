SELECT
    month_no::INT AS month_no,
    ['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'][month_no] AS month_label,
    '/' || lower(month_label) AS mark
FROM range(1, 13) t(month_no)
