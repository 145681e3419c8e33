-- uses: revenue_pivot
SELECT * EXCLUDE (revenue_other, n_natures), revenue_total - revenue_other AS revenue_main FROM revenue_pivot
