SELECT src, list_sort(list(DISTINCT dst)) AS neighbors, count(DISTINCT dst) AS out_degree
FROM web_links GROUP BY src
