-- Products with trimmed text, title-cased colour, margin and the active flag at the run time.
SELECT ProductId, ProductNumber,
  trim(Name, ' ' || chr(9) || chr(160)) AS Name,
  array_to_string(list_transform(string_split(lower(trim(Color, ' ' || chr(9) || chr(160))), ' '),
                  lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS Color,
  trim(CategoryName, ' ' || chr(9) || chr(160)) AS CategoryName,
  ListPrice, StandardCost, ListPrice - StandardCost AS margin,
  (DiscontinuedDate IS NULL AND (SellEndDate IS NULL OR SellEndDate > TIMESTAMP '2024-07-03 12:00:00')) AS is_active
FROM catalog_products
