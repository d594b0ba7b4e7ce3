SELECT count(DISTINCT cve.cve_data_meta.id) AS n_docs FROM cve_feed
