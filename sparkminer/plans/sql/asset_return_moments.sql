WITH r AS (SELECT DISTINCT portfolio_id, period, asset, ret FROM asset_returns WHERE ret IS NOT NULL),
m AS (SELECT portfolio_id, asset, avg(ret) AS mean FROM r GROUP BY 1, 2),
c AS (SELECT a.portfolio_id, a.asset AS asset_i, b.asset AS asset_j, count(*) AS n, covar_samp(a.ret, b.ret) AS cov
      FROM r a JOIN r b ON a.portfolio_id = b.portfolio_id AND a.period = b.period GROUP BY 1, 2, 3)
SELECT mi.portfolio_id, mi.asset AS asset_i, mj.asset AS asset_j, mi.mean AS mean_i, mj.mean AS mean_j,
       coalesce(c.n, 0) AS n, CASE WHEN c.n >= 2 THEN c.cov END AS cov
FROM m mi JOIN m mj ON mi.portfolio_id = mj.portfolio_id
LEFT JOIN c ON c.portfolio_id = mi.portfolio_id AND c.asset_i = mi.asset AND c.asset_j = mj.asset
