SELECT field, nullif(state, '') AS state, sum(val) AS total,
       exp(avg(ln(if(val > 0, val, NULL)))) AS geometric_mean, sqrt(avg(val * val)) AS root_mean_square
FROM indicator_facts
GROUP BY ALL
