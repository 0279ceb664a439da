SELECT schema_version, CAST(count(*) AS BIGINT) AS messages FROM bronze GROUP BY schema_version
