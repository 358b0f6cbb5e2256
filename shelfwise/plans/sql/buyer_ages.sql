-- uses: training_rows, age_group
SELECT customer_id, age, band AS age_group
FROM (SELECT customer_id, coalesce(age, median(age) OVER ()) AS age
      FROM (SELECT DISTINCT customer_id FROM training_rows) LEFT JOIN age_group USING (customer_id))
LEFT JOIN age_bands ON age > above AND age <= up_to
