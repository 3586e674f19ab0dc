-- Every split of every frequent itemset with its metrics.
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
)
SELECT antecedents, consequents, antecedent_support, consequent_support, support, confidence, lift, leverage, conviction FROM metrics
