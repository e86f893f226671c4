-- uses: category_values, category_vocabulary
SELECT loanid, source_column, category
FROM category_values v
WHERE purpose = 'scoring'
  AND NOT EXISTS (
      SELECT 1 FROM category_vocabulary known
      WHERE known.source_column = v.source_column
        AND known.category IS NOT DISTINCT FROM v.category)
