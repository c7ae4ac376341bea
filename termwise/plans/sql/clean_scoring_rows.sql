SELECT * REPLACE ('HK1 2024-2025' AS term, 20241 AS term_order) FROM ${shaped_registrations}
