-- Itemsets, rules and products left by each combination of thresholds.
WITH RECURSIVE b AS (
  SELECT DISTINCT invoice_id, product_code AS item FROM invoice_lines WHERE product_code IS NOT NULL
),
nb AS (SELECT count(DISTINCT invoice_id) AS n FROM b),
rec(invoice_id, items, last_item) AS (
  SELECT invoice_id, [item], item FROM (
    SELECT invoice_id, item, count(*) OVER (PARTITION BY item) AS c FROM b
  ) WHERE c >= 0.03 * (SELECT n FROM nb)
  UNION ALL
  SELECT invoice_id, items, last_item FROM (
    SELECT r.invoice_id, list_append(r.items, b.item) AS items, b.item AS last_item,
           count(*) OVER (PARTITION BY list_append(r.items, b.item)) AS c
    FROM rec r JOIN b ON b.invoice_id = r.invoice_id AND b.item > r.last_item
  ) WHERE c >= 0.03 * (SELECT n FROM nb)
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
t AS (
  SELECT s, c, l FROM (VALUES (0.03), (0.05)) a(s), (VALUES (0.5)) b(c), (VALUES (1.5), (2.0)) d(l)
),
kept AS (
  SELECT s, c, l, antecedents, consequents FROM t JOIN rules ON n >= s * nn AND n >= c * n_a AND n * nn >= l * n_a * n_c
)
SELECT CAST(s AS DOUBLE) AS min_support, CAST(c AS DOUBLE) AS min_confidence, CAST(l AS DOUBLE) AS min_lift,
       (SELECT count(*) FROM itemsets WHERE cnt >= s * (SELECT n FROM nb)) AS itemsets,
       (SELECT count(*) FROM kept k WHERE (k.s, k.c, k.l) = (t.s, t.c, t.l)) AS rules,
       (SELECT count(DISTINCT p) FROM (SELECT k.s, k.c, k.l, unnest(antecedents || consequents) AS p FROM kept k) k
        WHERE (k.s, k.c, k.l) = (t.s, t.c, t.l)) AS products
FROM t
