-- uses: age_bands
SELECT customer_id, age, band AS fit_group,
       CASE WHEN age <= 0 THEN '18-25' WHEN age > 100 THEN '55+' ELSE band END AS lookup_group
FROM (SELECT customer_id, CASE WHEN NOT isnan(age) THEN age END AS age FROM customer_profiles)
LEFT JOIN age_bands ON age > above AND age <= up_to
