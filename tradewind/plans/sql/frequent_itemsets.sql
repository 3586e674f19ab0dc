-- All itemsets on at least 5% of baskets, grown level by level.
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
itemsets AS (SELECT items, len(items) AS length, count(*) AS cnt FROM rec GROUP BY items)
SELECT items, CAST(length AS INTEGER) AS length, cnt AS count, cnt / (SELECT n FROM nb) AS support FROM itemsets
