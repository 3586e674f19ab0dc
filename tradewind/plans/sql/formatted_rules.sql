-- Filtered rules with codes and names joined as text.
WITH RECURSIVE b AS (
  SELECT DISTINCT invoice_id, product_code AS item FROM invoice_lines WHERE product_code IS NOT NULL
),
nb AS (SELECT count(DISTINCT invoice_id) AS n FROM b),
rec(invoice_id, items, last_item) AS (
  SELECT invoice_id, [item], item FROM (
    SELECT invoice_id, item, count(*) OVER (PARTITION BY item) AS c FROM b
  ) WHERE c >= 0.05 * (SELECT n FROM nb)
  UNION ALL
  SELECT invoice_id, items, last_item FROM (
    SELECT r.invoice_id, list_append(r.items, b.item) AS items, b.item AS last_item,
           count(*) OVER (PARTITION BY list_append(r.items, b.item)) AS c
    FROM rec r JOIN b ON b.invoice_id = r.invoice_id AND b.item > r.last_item
  ) WHERE c >= 0.05 * (SELECT n FROM nb)
),
itemsets AS (SELECT items, len(items) AS length, count(*) AS cnt FROM rec GROUP BY items),
splits AS (
  SELECT items, cnt, mask,
         list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedents,
         list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequents
  FROM (SELECT items, cnt, length, unnest(range(1, CAST(2 ** length AS BIGINT) - 1)) AS mask FROM itemsets WHERE length >= 2)
),
rules AS (
  SELECT s.antecedents, s.consequents, s.cnt AS n, a.cnt AS n_a, c.cnt AS n_c, (SELECT n FROM nb) AS nn
  FROM splits s JOIN itemsets a ON a.items = s.antecedents JOIN itemsets c ON c.items = s.consequents
),
metrics AS (
  SELECT antecedents, consequents, n, n_a, n_c, nn,
         n_a / nn AS antecedent_support, n_c / nn AS consequent_support, n / nn AS support,
         n / n_a AS confidence, (n / n_a) / (n_c / nn) AS lift, n / nn - (n_a / nn) * (n_c / nn) AS leverage,
         CASE WHEN n = n_a THEN 'Infinity'::DOUBLE ELSE (1 - n_c / nn) / (1 - n / n_a) END AS conviction
  FROM rules
),
kept AS (SELECT * FROM metrics WHERE n >= 0.5 * n_a AND n * nn >= 2 * n_a * n_c),
dim AS (
  SELECT product_code, product_name, category, subcategory FROM (
    SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY line_id DESC) AS rn
    FROM invoice_lines WHERE product_code IS NOT NULL
  ) WHERE rn = 1
),
tot AS (
  SELECT product_code, CAST(round_even(sum(net_amount), 2) AS DECIMAL(28, 2)) AS total
  FROM invoice_lines WHERE product_code IS NOT NULL GROUP BY product_code
),
items AS (
  SELECT k.antecedents, k.consequents, 'a' AS side, u.pos, u.item FROM kept k,
         unnest(k.antecedents) WITH ORDINALITY AS u(item, pos)
  UNION ALL
  SELECT k.antecedents, k.consequents, 'c', u.pos, u.item FROM kept k,
         unnest(k.consequents) WITH ORDINALITY AS u(item, pos)
),
looked AS (
  SELECT i.*, d.product_name, d.category, d.subcategory, t.total
  FROM items i LEFT JOIN dim d ON d.product_code = i.item LEFT JOIN tot t ON t.product_code = i.item
),
gathered AS (
  SELECT antecedents, consequents,
         list(product_name ORDER BY pos) FILTER (WHERE side = 'a') AS ant_names,
         list(category ORDER BY pos) FILTER (WHERE side = 'a') AS ant_categories,
         list(subcategory ORDER BY pos) FILTER (WHERE side = 'a') AS ant_subcategories,
         list(total ORDER BY pos) FILTER (WHERE side = 'a') AS ant_totals,
         list(product_name ORDER BY pos) FILTER (WHERE side = 'c') AS con_names,
         list(category ORDER BY pos) FILTER (WHERE side = 'c') AS con_categories,
         list(subcategory ORDER BY pos) FILTER (WHERE side = 'c') AS con_subcategories,
         list(total ORDER BY pos) FILTER (WHERE side = 'c') AS con_totals
  FROM looked GROUP BY antecedents, consequents
),
enriched AS (SELECT k.*, g.* EXCLUDE (antecedents, consequents) FROM kept k JOIN gathered g USING (antecedents, consequents))
SELECT array_to_string(list_transform(antecedents, lambda x: CAST(x AS VARCHAR)), ', ') AS antecedents_text,
       array_to_string(list_transform(consequents, lambda x: CAST(x AS VARCHAR)), ', ') AS consequents_text,
       array_to_string(list_transform(ant_names, lambda x: coalesce(x, '')), ', ') AS ant_names_text,
       array_to_string(list_transform(con_names, lambda x: coalesce(x, '')), ', ') AS con_names_text,
       support, confidence, lift
FROM enriched
