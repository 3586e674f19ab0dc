-- Customer rows per local district name, largest first.
SELECT district_local, count(*) AS customers FROM customer_master
WHERE district_local IS NOT NULL GROUP BY district_local ORDER BY customers DESC, district_local
