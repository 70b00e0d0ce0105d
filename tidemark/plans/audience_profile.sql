-- Rows and distinct persons per audience, product and sub-product as stored.
SELECT audience, product, sub_product, count(*) AS rows, count(DISTINCT person_id) AS persons
FROM person_sub_products GROUP BY audience, product, sub_product
