WITH cells AS (
  SELECT 'customer' AS t, c, v FROM (SELECT COLUMNS(* EXCLUDE c_acctbal)::VARCHAR FROM customer) UNPIVOT (v FOR c IN (COLUMNS(*)))
  UNION ALL SELECT 'supplier', c, v FROM (SELECT COLUMNS(* EXCLUDE s_acctbal)::VARCHAR FROM supplier) UNPIVOT (v FOR c IN (COLUMNS(*)))
  UNION ALL SELECT 'part', c, v FROM (SELECT COLUMNS(* EXCLUDE p_retailprice)::VARCHAR FROM part) UNPIVOT (v FOR c IN (COLUMNS(*)))
  UNION ALL SELECT 'orders', c, v FROM (SELECT COLUMNS(* EXCLUDE (o_totalprice, o_orderdate))::VARCHAR FROM orders) UNPIVOT (v FOR c IN (COLUMNS(*)))
  UNION ALL SELECT 'lineitem', c, v FROM (
    SELECT COLUMNS(* EXCLUDE (l_quantity, l_extendedprice, l_discount, l_tax, l_shipdate))::VARCHAR FROM lineitem) UNPIVOT (v FOR c IN (COLUMNS(*)))
  UNION ALL SELECT 'nation', c, v FROM (SELECT COLUMNS(*)::VARCHAR FROM nation) UNPIVOT (v FOR c IN (COLUMNS(*)))
  UNION ALL SELECT 'region', c, v FROM (SELECT COLUMNS(*)::VARCHAR FROM region) UNPIVOT (v FOR c IN (COLUMNS(*)))),
held AS (SELECT t, c, v, regexp_matches(c, '(key|size|linenumber)$') AS is_number, count(*) AS n FROM cells GROUP BY ALL),
whole AS (SELECT t, c, count(*) AS valores, sum(n) AS filled FROM held GROUP BY ALL),
counts AS (
  SELECT 'customer' AS t, count(*) AS n FROM customer UNION ALL SELECT 'supplier', count(*) FROM supplier
  UNION ALL SELECT 'part', count(*) FROM part UNION ALL SELECT 'orders', count(*) FROM orders
  UNION ALL SELECT 'lineitem', count(*) FROM lineitem UNION ALL SELECT 'nation', count(*) FROM nation
  UNION ALL SELECT 'region', count(*) FROM region),
keys AS (SELECT t, c, n FROM whole JOIN counts USING (t) WHERE filled = n AND valores = n),
shared AS (
  SELECT a.t, a.c, b.t AS rt, b.c AS rc, k.n, count(*) AS both_have
  FROM held a JOIN held b ON a.v = b.v AND a.is_number = b.is_number AND (a.t, a.c) <> (b.t, b.c)
  JOIN keys k ON k.t = b.t AND k.c = b.c GROUP BY ALL)
SELECT t AS TABLA, c AS COLUMNA, rt AS TABLA_REF, rc AS COLUMNA_REF, valores, valores / n AS cobertura,
       row_number() OVER (PARTITION BY t, c ORDER BY valores / n DESC, rt, rc) = 1 AS mejor
FROM shared JOIN whole USING (t, c) WHERE both_have = valores
