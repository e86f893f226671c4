-- uses: category_vocabulary
-- The indicators in their fixed order, after the numeric inputs.
SELECT CAST(55 + row_number() OVER (ORDER BY source_column, category_no) AS INTEGER) AS feature_no,
       indicator AS feature, source_column, category
FROM category_vocabulary
WHERE indicator IS NOT NULL
