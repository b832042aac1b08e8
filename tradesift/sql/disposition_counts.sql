SELECT disposition, CAST(count(*) AS BIGINT) AS messages FROM classified GROUP BY disposition
