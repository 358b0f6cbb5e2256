-- uses: cold_lists
SELECT * EXCLUDE (n) FROM cold_lists
